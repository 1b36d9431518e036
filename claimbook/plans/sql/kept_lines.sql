-- Claim lines that have an insurer and a period.
SELECT * FROM typed_lines WHERE is_claim AND reg_ans IS NOT NULL AND day IS NOT NULL
