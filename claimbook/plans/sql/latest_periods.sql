-- The three latest periods of the consolidation.
SELECT DISTINCT ano, trimestre FROM consolidate_claim_expenses ORDER BY ALL DESC LIMIT 3
