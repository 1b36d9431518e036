WITH local_totals AS (
    SELECT reg_ans, ano, trimestre, sum(greatest(balance, 0))::DECIMAL(18, 2) AS valor_local
    FROM local_lines
    WHERE is_claim
    GROUP BY ALL
)
SELECT reg_ans, ano, trimestre, valor_despesas AS valor_default, valor_local,
       (coalesce(valor_local, 0) - coalesce(valor_despesas, 0))::DECIMAL(18, 2) AS difference
FROM consolidate_claim_expenses FULL JOIN local_totals USING (reg_ans, ano, trimestre)
