-- The enriched totals that the insurer report counts.
SELECT *, (valor_despesas::DECIMAL(38, 2) * 100)::HUGEINT AS cents
FROM enrich_quarterly_expenses
WHERE cnpj_valido AND razao_social IS NOT NULL AND uf IS NOT NULL
