SELECT reg_ans, cd_conta, source_file, ano, trimestre, amount AS valor_despesas,
       CASE WHEN balance IS NULL THEN 'unreadable' WHEN balance < 0 THEN 'negative' ELSE 'ok' END
           AS amount_state,
       CASE WHEN reg_ans IS NULL THEN 'no_insurer' WHEN day IS NULL THEN 'no_period' ELSE 'kept' END
           AS outcome
FROM typed_lines
WHERE is_claim
