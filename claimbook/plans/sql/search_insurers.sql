WITH searches AS (
    SELECT DISTINCT request_id, coalesce(busca, '') AS term,
           coalesce(page_no, 1) AS page, coalesce(page_size, 10) AS size,
           page >= 1 AND size BETWEEN 1 AND 100 AS is_valid
    FROM api_requests
    WHERE route = 'search'
), ranked AS (
    SELECT term, row_number() OVER listing AS place,
           {'registro_ans': registro_ans, 'cnpj': cnpj, 'razao_social': razao_social, 'uf': uf}
               AS insurer
    FROM search_matches
    WINDOW listing AS (PARTITION BY term ORDER BY razao_social NULLS LAST, registro_ans)
), pages AS (
    SELECT term, page, size, list(insurer ORDER BY place) AS listed
    FROM (SELECT DISTINCT term, page, size FROM searches WHERE is_valid) JOIN ranked USING (term)
    WHERE (place - 1) // size + 1 = page
    GROUP BY ALL
)
SELECT request_id, if(is_valid, 200, 422) AS status, page AS page_no, size AS page_size,
       if(is_valid, coalesce(found, 0), NULL) AS total,
       if(is_valid, coalesce(listed, []), NULL) AS insurers
FROM searches
LEFT JOIN (SELECT term, count(*) AS found FROM ranked GROUP BY term) USING (term)
LEFT JOIN pages USING (term, page, size)
