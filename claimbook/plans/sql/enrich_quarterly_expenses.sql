SELECT reg_ans, cnpj, repaired AS razao_social, uf, ano, trimestre, valor_despesas, cnpj_valido
FROM consolidate_claim_expenses JOIN checked_registry ON registro_operadora = reg_ans
