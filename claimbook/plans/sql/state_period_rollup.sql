SELECT CASE grouping(uf, ano, trimestre)
           WHEN 0 THEN 'state_quarter' WHEN 1 THEN 'state_year' WHEN 3 THEN 'state'
           WHEN 4 THEN 'quarter' WHEN 5 THEN 'year' ELSE 'all'
       END AS grain,
       uf, ano, trimestre, sum(valor_despesas) AS despesas_totais,
       count(*) AS observations, count(DISTINCT reg_ans) AS insurers
FROM observations
GROUP BY ROLLUP (uf), ROLLUP (ano, trimestre)
HAVING count(*) > 0
