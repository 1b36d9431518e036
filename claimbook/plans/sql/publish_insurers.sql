SELECT registro_operadora AS registro_ans, cnpj, cleaned AS razao_social, uf
FROM checked_registry
QUALIFY count(*) OVER (PARTITION BY registro_operadora) = 1
    AND length(registro_operadora) <= 20
    AND coalesce(length(cnpj), 0) <= 14
    AND coalesce(length(cleaned), 0) <= 255
    AND coalesce(length(uf), 0) <= 2
