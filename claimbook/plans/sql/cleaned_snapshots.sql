-- The rows of all registry downloads, with their names repaired and trimmed.
SELECT snapshot_date, registro_operadora AS registro_ans, cnpj, cleaned AS razao_social, uf
FROM registry_snapshots LEFT JOIN name_repairs ON raw_name = registry_snapshots.razao_social
