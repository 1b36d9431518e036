WITH ids AS (
    SELECT row_number() OVER (ORDER BY total_despesas DESC, razao_social, uf) AS id,
           razao_social, trimmed, uf
    FROM trimmed_report
    WHERE fits
), shares AS (
    SELECT id, reg_ans AS registro_ans, trimmed, uf, count(*) AS observations,
           sum(valor_despesas)::DECIMAL(18, 2) AS valor_despesas
    FROM observations
    JOIN ids USING (razao_social, uf)
    GROUP BY ALL
)
SELECT id, registro_ans, trimmed AS razao_social, shares.uf, observations, valor_despesas,
       insurers.registro_ans IS NOT NULL AS listed, cnpj
FROM shares
LEFT JOIN publish_insurers AS insurers USING (registro_ans)
