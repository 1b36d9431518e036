SELECT digits AS cnpj, cleaned AS razao_social, registro_operadora AS registro_ans,
       count(*) OVER company AS registry_rows,
       count(DISTINCT cleaned) OVER company AS distinct_names
FROM checked_registry
WHERE cnpj_valido AND cleaned <> ''
WINDOW company AS (PARTITION BY digits)
QUALIFY row_number() OVER (
    PARTITION BY digits
    ORDER BY try_strptime(regexp_extract(data_registro, '^\d{4}-\d\d-\d\d$'), '%Y-%m-%d')
                 DESC NULLS LAST,
             registro_operadora DESC NULLS LAST, cleaned DESC
) = 1
