SELECT reg_ans, ano, trimestre, source_file, valor_despesas,
       lag(source_file) OVER refiled AS previous_file,
       lag(valor_despesas) OVER refiled AS previous_valor,
       (valor_despesas - previous_valor)::DECIMAL(18, 2) AS difference
FROM filing_totals
WINDOW refiled AS (PARTITION BY reg_ans, ano, trimestre ORDER BY landed_at, source_file)
QUALIFY difference <> 0
