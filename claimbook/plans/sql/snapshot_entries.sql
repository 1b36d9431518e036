-- One entry per download and key.
SELECT * FROM cleaned_snapshots
WHERE registro_ans IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, registro_ans
    ORDER BY cnpj NULLS LAST, razao_social NULLS LAST, uf NULLS LAST
) = 1
