SELECT reg_ans, ano, trimestre, sum(amount)::DECIMAL(18, 2) AS valor_despesas,
       count(*) AS line_count, max(landed_at) AS last_landed_at
FROM kept_lines
GROUP BY ALL
