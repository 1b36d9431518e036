-- What each file says about each insurer's quarter.
SELECT reg_ans, ano, trimestre, source_file,
       sum(if(is_claim, amount, 0))::DECIMAL(18, 2) AS valor_despesas, max(landed_at) AS landed_at
FROM typed_lines
WHERE reg_ans IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
