SELECT reg_ans, ano, trimestre, source_file, parent.cd_conta,
       parent.balance AS subtotal, sum(detail.balance) AS details, count(*) AS detail_accounts,
       (min(parent.unreadable_lines) + sum(detail.unreadable_lines))::BIGINT AS unreadable_lines,
       (min(parent.repeated_lines) + sum(detail.repeated_lines))::BIGINT AS repeated_lines,
       parent.balance - sum(detail.balance) AS difference
FROM filed_accounts AS parent
JOIN filed_accounts AS detail USING (reg_ans, ano, trimestre, source_file)
WHERE parent.is_parent AND NOT detail.is_parent AND starts_with(detail.cd_conta, parent.cd_conta)
GROUP BY reg_ans, ano, trimestre, source_file, parent.cd_conta, parent.balance
HAVING difference <> 0
