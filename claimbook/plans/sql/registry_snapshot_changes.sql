WITH earlier AS (
    SELECT next_date AS snapshot_date, registro_ans, true AS was_there,
           cnpj AS old_cnpj, razao_social AS old_name, uf AS old_uf
    FROM snapshot_entries JOIN download_days USING (snapshot_date)
    WHERE next_date IS NOT NULL
), later AS (
    SELECT snapshot_date, registro_ans, true AS is_there,
           cnpj AS new_cnpj, razao_social AS new_name, uf AS new_uf
    FROM snapshot_entries JOIN download_days USING (snapshot_date)
    WHERE previous_date IS NOT NULL
)
SELECT snapshot_date, registro_ans,
       CASE WHEN was_there IS NULL THEN 'added' WHEN is_there IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_cnpj, old_name, old_uf, new_cnpj, new_name, new_uf
FROM earlier FULL JOIN later USING (snapshot_date, registro_ans)
WHERE (was_there, old_cnpj, old_name, old_uf)
    IS DISTINCT FROM (is_there, new_cnpj, new_name, new_uf)
