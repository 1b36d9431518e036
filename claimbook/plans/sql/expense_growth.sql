WITH compared AS (
    SELECT this.*, prior.valor_despesas AS year_before,
           (this.valor_despesas - year_before)::DOUBLE / nullif(year_before, 0)::DOUBLE AS growth
    FROM consolidate_claim_expenses AS this
    LEFT JOIN consolidate_claim_expenses AS prior
      ON prior.reg_ans = this.reg_ans AND prior.trimestre = this.trimestre
     AND prior.ano = this.ano - 1
)
SELECT *,
       (sum(valor_despesas - year_before) FILTER (growth IS NOT NULL) OVER market)::DOUBLE
           / (sum(year_before) FILTER (growth IS NOT NULL) OVER market)::DOUBLE AS market_growth
FROM compared
WINDOW market AS (PARTITION BY ano, trimestre)
