"""Models trained on filings: forecasting, risk profiles, anomaly detection and entity resolution."""
