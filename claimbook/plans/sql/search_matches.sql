-- Every search term with every insurer that it finds.
WITH patterns AS (
    SELECT term, '%' || translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                     || '%' AS pattern
    FROM search_terms
), searchable AS (
    SELECT *,
           translate(razao_social, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS name,
           translate(cnpj, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tax_id
    FROM publish_insurers
)
SELECT term, registro_ans, cnpj, razao_social, uf
FROM patterns
JOIN searchable ON term = '' OR name LIKE pattern ESCAPE '\' OR tax_id LIKE pattern ESCAPE '\'
