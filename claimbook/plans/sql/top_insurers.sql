SELECT id::INTEGER AS place, razao_social, uf, total_despesas
FROM publish_expense_statistics
WHERE id <= 5
