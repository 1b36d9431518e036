WITH balances AS (
    SELECT reg_ans, ano, trimestre, sum(amount)::DECIMAL(18, 2) AS year_to_date
    FROM kept_lines
    WHERE starts_with(cd_conta, '4')
    GROUP BY ALL
)
SELECT this.*,
       (this.year_to_date - CASE WHEN this.trimestre = 1 THEN 0 ELSE prior.year_to_date END)
           ::DECIMAL(18, 2) AS quarter_expense
FROM balances AS this
LEFT JOIN balances AS prior
  ON prior.reg_ans = this.reg_ans AND prior.ano = this.ano AND prior.trimestre = this.trimestre - 1
