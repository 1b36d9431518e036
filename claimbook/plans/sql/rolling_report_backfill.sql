SELECT *, rank() OVER (PARTITION BY ano, trimestre ORDER BY total_despesas DESC) AS place
FROM (
    SELECT ends.ano, ends.trimestre, razao_social, uf,
           sum(valor_despesas)::DECIMAL(18, 2) AS total_despesas,
           ((2 * sum(cents) + count(*)) // (2 * count(*)) * 0.01)
               ::DECIMAL(18, 2) AS media_trimestral,
           (floor(0.5 + sqrt(
               (count(*) * sum(cents * cents) - sum(cents) * sum(cents))
                   / greatest(count(*) * (count(*) - 1), 1)
           ))::BIGINT * 0.01)::DECIMAL(18, 2) AS desvio_padrao
    FROM (SELECT DISTINCT ano, trimestre FROM consolidate_claim_expenses) AS ends
    JOIN observations AS seen
      ON (ends.ano - seen.ano) * 4 + ends.trimestre - seen.trimestre BETWEEN 0 AND 2
    GROUP BY ALL
)
