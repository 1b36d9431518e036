SELECT label,
       CASE
           WHEN label LIKE '%eventos%' AND label LIKE '%sinistros%' THEN 'both'
           WHEN label LIKE '%eventos%' THEN 'eventos'
           WHEN label LIKE '%sinistros%' THEN 'sinistros'
           ELSE 'none'
       END AS keyword,
       count(*) AS line_count, count(DISTINCT reg_ans) AS insurers, sum(amount) AS amount
FROM (
    SELECT *, lower(trim(regexp_replace(coalesce(descricao, ''), ' +', ' ', 'g'), ' ')) AS label
    FROM typed_lines
)
GROUP BY label
