-- Each set of identical kept lines, with its size and the number of files it spans.
SELECT reg_ans, ano, trimestre, cd_conta, descricao, vl_saldo_final, amount,
       count(*) AS copies, count(DISTINCT source_file) AS files
FROM kept_lines
GROUP BY ALL
