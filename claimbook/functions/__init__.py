"""Column expressions for the raw values found in filings, registries and portal pages."""
