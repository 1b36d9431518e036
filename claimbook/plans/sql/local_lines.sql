-- The lines with an insurer and a period, read with day-first dates and thousands separators.
SELECT reg_ans, year(local_day)::INTEGER AS ano, quarter(local_day)::INTEGER AS trimestre,
       source_file, landed_at, cd_conta, is_claim,
       coalesce(local_balance, 0)::DECIMAL(18, 2) AS balance, local_balance IS NULL AS unreadable
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}')
                THEN try_strptime(written, ['%d/%m/%Y', '%m/%d/%Y']) ELSE day END AS local_day,
           CASE WHEN contains(vl_saldo_final, ',')
                THEN TRY_CAST(replace(replace(vl_saldo_final, '.', ''), ',', '.') AS DECIMAL(18, 2))
                ELSE balance END AS local_balance
    FROM typed_lines
)
WHERE reg_ans IS NOT NULL AND local_day IS NOT NULL
