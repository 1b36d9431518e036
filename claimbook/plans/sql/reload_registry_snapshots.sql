WITH tested AS (
    SELECT snapshot_date,
           registro_ans IS NULL OR count(*) OVER (PARTITION BY snapshot_date, registro_ans) > 1
               OR length(registro_ans) > 20 OR length(cnpj) > 14
               OR length(razao_social) > 255 OR length(uf) > 2 AS violating
    FROM cleaned_snapshots
), attempts AS (
    SELECT snapshot_date, count(*) AS rows_offered, count(*) FILTER (violating) AS rows_violating,
           rows_violating = 0 AS loaded
    FROM tested
    GROUP BY snapshot_date
)
SELECT attempts.*, coalesce(good.rows_offered, 0) AS rows_in_table,
       good.snapshot_date AS serving_date
FROM attempts
ASOF LEFT JOIN (SELECT * FROM attempts WHERE loaded) AS good
  ON attempts.snapshot_date >= good.snapshot_date
