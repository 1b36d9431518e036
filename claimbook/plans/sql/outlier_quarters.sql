SELECT *, if(valor_despesas > median_despesas, 'high', 'low') AS direction
FROM (
    SELECT *, median(valor_despesas::DECIMAL(19, 3)) OVER insurer AS median_despesas
    FROM consolidate_claim_expenses
    WINDOW insurer AS (PARTITION BY reg_ans)
    QUALIFY count(*) OVER insurer >= 4
)
WHERE median_despesas > 0
  AND (valor_despesas >= median_despesas * 10 OR valor_despesas <= median_despesas * 0.1)
