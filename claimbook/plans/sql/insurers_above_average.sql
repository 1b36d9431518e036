SELECT reg_ans, (count(*) FILTER (above))::INTEGER AS quarters_above,
       count(*)::INTEGER AS quarters_filed, sum(valor_despesas) AS valor_despesas
FROM (
    SELECT *, valor_despesas::DECIMAL(38, 2) * count(*) OVER market
                  > sum(valor_despesas) OVER market AS above
    FROM consolidate_claim_expenses JOIN latest_periods USING (ano, trimestre)
    WINDOW market AS (PARTITION BY ano, trimestre)
)
GROUP BY reg_ans
HAVING quarters_above >= 2
