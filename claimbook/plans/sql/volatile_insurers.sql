SELECT row_number() OVER (ORDER BY desvio_padrao DESC, id) AS place,
       razao_social, uf, desvio_padrao, media_trimestral
FROM publish_expense_statistics
QUALIFY desvio_padrao::DECIMAL(38, 2) * count(*) OVER () > sum(desvio_padrao) OVER ()
