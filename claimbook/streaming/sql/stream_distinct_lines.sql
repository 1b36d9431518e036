SELECT reg_ans, ano, trimestre,
       sum(amount)::DECIMAL(18, 2) AS valor_despesas, count(*) AS line_count
FROM line_copies
GROUP BY ALL
