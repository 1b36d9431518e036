SELECT latest.razao_social, uf,
       sum(valor_despesas)::DECIMAL(18, 2) AS total_despesas,
       ((2 * sum(cents) + count(*)) // (2 * count(*)) * 0.01)
           ::DECIMAL(18, 2) AS media_trimestral,
       (floor(0.5 + sqrt(
           (count(*) * sum(cents * cents) - sum(cents) * sum(cents))
               / greatest(count(*) * (count(*) - 1), 1)
       ))::BIGINT * 0.01)::DECIMAL(18, 2) AS desvio_padrao,
       count(DISTINCT reg_ans) AS registrations
FROM checked_registry
JOIN latest_name_per_cnpj AS latest ON latest.cnpj = digits
JOIN (
    SELECT *, (valor_despesas::DECIMAL(38, 2) * 100)::HUGEINT AS cents
    FROM consolidate_claim_expenses
) ON reg_ans = registro_operadora
WHERE uf IS NOT NULL
GROUP BY ALL
