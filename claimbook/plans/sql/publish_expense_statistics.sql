SELECT row_number() OVER (ORDER BY total_despesas DESC, report.razao_social, uf) AS id,
       trimmed AS razao_social, uf, total_despesas, media_trimestral, desvio_padrao
FROM trimmed_report AS report
WHERE fits
