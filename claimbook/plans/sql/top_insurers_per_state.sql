SELECT uf, (row_number() OVER ranking)::INTEGER AS place, razao_social, total_despesas,
       total_despesas::DOUBLE / nullif(sum(total_despesas) OVER state, 0)::DOUBLE AS state_share,
       (sum(total_despesas) OVER ranking)::DOUBLE
           / nullif(sum(total_despesas) OVER state, 0)::DOUBLE AS running_share
FROM publish_expense_statistics
WINDOW state AS (PARTITION BY uf), ranking AS (PARTITION BY uf ORDER BY id)
QUALIFY place <= 5
