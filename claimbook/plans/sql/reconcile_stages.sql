SELECT stage_no, stage, row_count, coalesce(total, 0)::DECIMAL(38, 2) AS amount,
       amount - lag(amount) OVER (ORDER BY stage_no) AS amount_change
FROM (
    SELECT 1 AS stage_no, 'claim_lines' AS stage, count(*) AS row_count, sum(amount) AS total
    FROM typed_lines WHERE is_claim
    UNION ALL SELECT 2, 'kept_lines', count(*), sum(amount) FROM kept_lines
    UNION ALL SELECT 3, 'consolidated', count(*), sum(valor_despesas)
    FROM consolidate_claim_expenses
    UNION ALL SELECT 4, 'registered', count(*), sum(valor_despesas)
    FROM consolidate_claim_expenses SEMI JOIN insurer_registry ON registro_operadora = reg_ans
    UNION ALL SELECT 5, 'joined', count(*), sum(valor_despesas) FROM enrich_quarterly_expenses
    UNION ALL SELECT 6, 'valid_cnpj', count(*), sum(valor_despesas)
    FROM enrich_quarterly_expenses WHERE cnpj_valido
    UNION ALL SELECT 7, 'observations', count(*), sum(valor_despesas) FROM observations
    UNION ALL SELECT 8, 'report', count(*), sum(total_despesas) FROM insurer_expense_report
    UNION ALL SELECT 9, 'published', count(*), sum(total_despesas) FROM publish_expense_statistics
)
