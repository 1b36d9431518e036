SELECT (row_number() OVER (ORDER BY sum(total_despesas) DESC, uf))::INTEGER AS place, uf,
       sum(total_despesas) AS despesas_totais,
       (((sum(total_despesas) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(18, 2)
           AS media_por_operadora,
       count(*) AS qtd_operadoras
FROM publish_expense_statistics
GROUP BY uf
QUALIFY place <= 5
