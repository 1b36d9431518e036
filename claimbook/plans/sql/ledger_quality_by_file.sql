SELECT source_file, count(*) AS line_count, count(DISTINCT reg_ans) AS insurers,
       count(*) FILTER (is_claim) AS claim_lines,
       count(*) - count(reg_ans) AS null_insurers,
       count(*) - count(descricao) AS null_descriptions,
       count(*) - count(day) AS bad_dates,
       count(*) - count(balance) AS unreadable_amounts,
       count(*) FILTER (balance < 0) AS negative_amounts
FROM typed_lines
GROUP BY ALL
