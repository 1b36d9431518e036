SELECT * EXCLUDE (last_landed_at) FROM merge_ledger_deliveries
