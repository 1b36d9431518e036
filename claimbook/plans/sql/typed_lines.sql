-- Every ledger line with its period, its balance and whether it is a claim.
SELECT *,
       year(day)::INTEGER AS ano,
       quarter(day)::INTEGER AS trimestre,
       greatest(coalesce(balance, 0), 0)::DECIMAL(18, 2) AS amount
FROM (
    SELECT *,
           coalesce(regexp_matches(lower(descricao), 'eventos|sinistros'), false) AS is_claim,
           TRY_CAST(replace(vl_saldo_final, ',', '.') AS DECIMAL(18, 2)) AS balance,
           CASE
               WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d([ T]\d.*)?')
                   THEN try_strptime(written[1:10], '%Y-%m-%d')
               WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}')
                   THEN try_strptime(written, ['%m/%d/%Y', '%d/%m/%Y'])
               WHEN regexp_full_match(written, '\d{8}') THEN try_strptime(written, '%Y%m%d')
               WHEN regexp_full_match(written, '\d{4}/\d\d?/\d\d?')
                   THEN try_strptime(written, '%Y/%m/%d')
           END AS day
    FROM (SELECT *, trim(data_ref, ' ') AS written FROM ledger_lines)
)
