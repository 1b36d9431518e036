SELECT reg_ans, ano, trimestre,
       sum(amount * copies)::DECIMAL(18, 2) AS valor_despesas,
       sum(copies - 1)::BIGINT AS extra_lines,
       sum(amount * (copies - 1))::DECIMAL(18, 2) AS extra_amount,
       max(files) > 1 AS across_files
FROM line_copies
GROUP BY reg_ans, ano, trimestre
HAVING extra_lines > 0
