SELECT reg_ans, ano, trimestre, source_file,
       sum(if(cd_conta LIKE '31%' AND NOT is_parent, balance, 0)) AS premiums,
       sum(if(cd_conta LIKE '41%' AND NOT is_parent, balance, 0)) AS claims,
       claims::DOUBLE / nullif(premiums, 0)::DOUBLE AS claims_ratio
FROM filed_accounts
WHERE cd_conta[1:2] IN ('31', '41')
GROUP BY reg_ans, ano, trimestre, source_file
QUALIFY row_number() OVER (
    PARTITION BY reg_ans, ano, trimestre ORDER BY max(landed_at) DESC, source_file DESC
) = 1
