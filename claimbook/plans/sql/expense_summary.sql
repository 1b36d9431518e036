SELECT coalesce(sum(total), 0)::DECIMAL(38, 2) AS total_despesas,
       coalesce(((sum(total) * 200)::HUGEINT + count(*)) // nullif(2 * count(*), 0) * 0.01, 0)
           ::DECIMAL(18, 2) AS media_geral,
       coalesce(
           list({'razao_social': razao_social, 'total_despesas': total} ORDER BY id)
               FILTER (id <= 5),
           []
       ) AS top_5_operadoras
FROM (SELECT id, razao_social, total_despesas AS total FROM publish_expense_statistics)
