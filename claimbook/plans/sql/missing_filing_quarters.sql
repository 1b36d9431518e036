WITH filed AS (
    SELECT reg_ans, ano * 4 + trimestre - 1 AS period FROM consolidate_claim_expenses
), latest AS (
    SELECT max(period) AS period FROM filed
), expected AS (
    SELECT reg_ans, unnest(generate_series(min(period), (SELECT period FROM latest))) AS period
    FROM filed SEMI JOIN insurer_registry ON registro_operadora = reg_ans
    GROUP BY reg_ans
), missing AS (
    SELECT *, period - row_number() OVER (PARTITION BY reg_ans ORDER BY period) AS run
    FROM expected ANTI JOIN filed USING (reg_ans, period)
)
SELECT reg_ans,
       (min(period) // 4)::INTEGER AS from_ano, (min(period) % 4 + 1)::INTEGER AS from_trimestre,
       (max(period) // 4)::INTEGER AS to_ano, (max(period) % 4 + 1)::INTEGER AS to_trimestre,
       count(*)::INTEGER AS quarters, max(period) = (SELECT period FROM latest) AS ongoing
FROM missing
GROUP BY reg_ans, run
