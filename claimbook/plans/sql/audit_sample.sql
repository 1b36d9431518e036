SELECT reg_ans, ano, trimestre, sum(amount)::DECIMAL(18, 2) AS valor_despesas,
       (row_number() OVER (
           PARTITION BY ano, trimestre ORDER BY sha256(concat_ws('|', reg_ans, ano, trimestre))
       ))::INTEGER AS draw_no,
       count(*) AS line_count, count(DISTINCT source_file) AS files
FROM kept_lines
GROUP BY reg_ans, ano, trimestre
QUALIFY draw_no <= 20
