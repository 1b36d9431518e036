SELECT reg_ans, ano, trimestre, sum(amount)::DECIMAL(18, 2) AS valor_despesas
FROM kept_lines
GROUP BY ALL
