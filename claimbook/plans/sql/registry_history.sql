WITH runs AS (
    SELECT *, download_no - row_number() OVER (
        PARTITION BY registro_ans, cnpj, razao_social, uf ORDER BY snapshot_date
    ) AS run
    FROM snapshot_entries JOIN download_days USING (snapshot_date)
)
SELECT registro_ans,
       (row_number() OVER (PARTITION BY registro_ans ORDER BY min(snapshot_date)))::INTEGER
           AS version_no,
       cnpj, razao_social, uf, min(snapshot_date) AS valid_from,
       last(next_date ORDER BY snapshot_date) AS valid_to
FROM runs
GROUP BY registro_ans, cnpj, razao_social, uf, run
