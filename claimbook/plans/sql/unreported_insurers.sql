SELECT reg_ans,
       CASE
           WHEN reg_ans IN (SELECT registro_operadora FROM checked_registry WHERE cnpj_valido)
               THEN 'no_name_or_state'
           WHEN reg_ans IN (SELECT registro_operadora FROM insurer_registry) THEN 'invalid_cnpj'
           WHEN ltrim(trim(reg_ans, ' '), '0')
                    IN (SELECT ltrim(trim(registro_operadora, ' '), '0') FROM insurer_registry)
               THEN 'key_format'
           ELSE 'unregistered'
       END AS reason,
       count(*) AS quarters, sum(valor_despesas) AS valor_despesas
FROM consolidate_claim_expenses ANTI JOIN observations USING (reg_ans)
GROUP BY reg_ans
