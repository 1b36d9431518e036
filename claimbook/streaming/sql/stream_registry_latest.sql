SELECT registro_ans, cnpj, razao_social, uf, last_seen AS snapshot_date,
       length(digits) = 14 AND replace(digits, digits[1], '') <> ''
       AND digits[13:14] = array_to_string([
           list_sum([(ascii(digits[n - i]) - 48) * (2 + (i - 1) % 8) FOR i IN range(1, n)])
               * 10 % 11 % 10
           FOR n IN [13, 14]
       ], '') AS cnpj_valido
FROM (
    SELECT *, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS digits
    FROM upsert_registry_snapshots
)
