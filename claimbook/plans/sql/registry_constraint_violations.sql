WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY registro_operadora) AS copies FROM checked_registry
)
SELECT registro_operadora, violation, observed
FROM counted, LATERAL (VALUES
    ('null_key', NULL::BIGINT, registro_operadora IS NULL),
    ('repeated_key', copies, registro_operadora IS NOT NULL AND copies > 1),
    ('long_key', length(registro_operadora), length(registro_operadora) > 20),
    ('long_cnpj', length(cnpj), length(cnpj) > 14),
    ('long_name', length(cleaned), length(cleaned) > 255),
    ('long_uf', length(uf), length(uf) > 2)
) AS tested(violation, observed, broken)
WHERE broken
