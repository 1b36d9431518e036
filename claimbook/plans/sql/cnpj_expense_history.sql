SELECT cnpj, ano, trimestre, sum(valor_despesas) AS valor_despesas, count(*) AS registrations
FROM publish_insurers JOIN consolidate_claim_expenses ON reg_ans = registro_ans
WHERE cnpj IN (SELECT cnpj FROM api_requests WHERE route = 'lookup')
GROUP BY ALL
