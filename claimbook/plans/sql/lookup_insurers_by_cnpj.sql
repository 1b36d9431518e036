SELECT request_id, cnpj, if(registro_ans IS NULL, 404, 200) AS status,
       registro_ans, razao_social, uf
FROM api_requests LEFT JOIN publish_insurers USING (cnpj)
WHERE route = 'lookup'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY registro_ans) = 1
