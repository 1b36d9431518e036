SELECT reg_ans, ano, trimestre, valor_despesas, source_file, landed_at,
       count(*) OVER (PARTITION BY reg_ans, ano, trimestre) AS filings
FROM filing_totals
QUALIFY row_number() OVER (
    PARTITION BY reg_ans, ano, trimestre ORDER BY landed_at DESC, source_file DESC
) = 1
