WITH marked AS (
    SELECT *, coalesce(cd_conta <> '', false) AND EXISTS (
        SELECT 1 FROM kept_lines AS child
        WHERE child.reg_ans = line.reg_ans AND child.source_file = line.source_file
          AND child.ano = line.ano AND child.trimestre = line.trimestre
          AND child.cd_conta <> line.cd_conta AND starts_with(child.cd_conta, line.cd_conta)
    ) AS is_subtotal
    FROM kept_lines AS line
)
SELECT reg_ans, ano, trimestre,
       sum(amount)::DECIMAL(18, 2) AS valor_despesas,
       (sum(amount) FILTER (NOT is_subtotal))::DECIMAL(18, 2) AS valor_leaves,
       count(*) FILTER (is_subtotal) AS subtotal_lines
FROM marked
GROUP BY ALL
