WITH shares AS (
    SELECT uf, ano, trimestre, sum(valor_despesas) AS expenses,
           expenses::DOUBLE / nullif(sum(sum(valor_despesas)) OVER market, 0)::DOUBLE AS share
    FROM observations
    GROUP BY uf, ano, trimestre, regexp_replace(cnpj, '[^0-9]', '', 'g')[1:8]
    WINDOW market AS (PARTITION BY uf, ano, trimestre)
)
SELECT uf, ano, trimestre, count(*) AS companies, sum(expenses) AS despesas_totais,
       max(share) AS largest_share,
       round(sum(share * share) * 10000)::INTEGER AS concentration_index
FROM shares
GROUP BY ALL
