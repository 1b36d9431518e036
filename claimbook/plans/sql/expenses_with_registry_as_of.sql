SELECT reg_ans, ano, trimestre, valor_despesas, cnpj, razao_social, uf, valid_from
FROM (SELECT *, last_day(make_date(ano, trimestre * 3, 1)) AS day FROM consolidate_claim_expenses)
LEFT JOIN registry_history
  ON registro_ans = reg_ans AND valid_from <= day AND day < coalesce(valid_to, 'infinity')
