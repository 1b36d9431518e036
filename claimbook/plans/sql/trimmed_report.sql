-- The insurer report with each name as it would be published, and whether the row fits the table.
SELECT *,
       regexp_replace(razao_social, '^[\pZ\t-\r\x1C-\x1F\x85]+|[\pZ\t-\r\x1C-\x1F\x85]+$', '', 'g')
           AS trimmed,
       length(trimmed) <= 255 AND length(uf) <= 2 AS fits
FROM insurer_expense_report
