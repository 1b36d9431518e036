SELECT busca, count(DISTINCT request_id) AS requests,
       (SELECT count(*) FROM search_matches WHERE term = busca) AS matches,
       (
           SELECT count(*) FROM publish_insurers AS insurer
           WHERE lower(strip_accents(insurer.razao_social))
                     LIKE '%' || lower(strip_accents(busca)) || '%' ESCAPE '\'
              OR lower(strip_accents(insurer.cnpj))
                     LIKE '%' || lower(strip_accents(busca)) || '%' ESCAPE '\'
       ) AS folded_matches
FROM api_requests
WHERE route = 'search' AND busca <> ''
GROUP BY busca
