SELECT registro_ans, cnpj, razao_social, uf,
       min(snapshot_date) OVER insurer AS first_seen, snapshot_date AS last_seen,
       snapshot_date = (SELECT max(snapshot_date) FROM registry_snapshots) AS active
FROM snapshot_entries
WINDOW insurer AS (PARTITION BY registro_ans)
QUALIFY snapshot_date = max(snapshot_date) OVER insurer
