SELECT reg_ans, count(*) AS est_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM ledger_lines
WHERE reg_ans IS NOT NULL
GROUP BY reg_ans
QUALIFY est_lines * 1000 >= total_lines
