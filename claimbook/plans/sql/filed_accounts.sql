-- Every account of every filing, with its signed balance and whether it has sub-accounts.
WITH accounts AS (
    SELECT reg_ans, ano, trimestre, source_file, cd_conta,
           sum(balance) AS balance, max(landed_at) AS landed_at,
           count(*) FILTER (unreadable) AS unreadable_lines, count(*) - 1 AS repeated_lines
    FROM local_lines
    WHERE cd_conta <> ''
    GROUP BY ALL
)
SELECT *, coalesce(starts_with(lead(cd_conta) OVER chart, cd_conta), false) AS is_parent
FROM accounts
WINDOW chart AS (PARTITION BY reg_ans, ano, trimestre, source_file ORDER BY cd_conta)
