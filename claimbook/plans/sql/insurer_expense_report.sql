SELECT razao_social, uf,
       sum(valor_despesas)::DECIMAL(18, 2) AS total_despesas,
       ((2 * sum(cents) + count(*)) // (2 * count(*)) * 0.01)
           ::DECIMAL(18, 2) AS media_trimestral,
       (floor(0.5 + sqrt(
           (count(*) * sum(cents * cents) - sum(cents) * sum(cents))
               / greatest(count(*) * (count(*) - 1), 1)
       ))::BIGINT * 0.01)::DECIMAL(18, 2) AS desvio_padrao
FROM observations
GROUP BY ALL
