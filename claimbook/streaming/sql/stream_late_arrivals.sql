SELECT date_trunc('week', landed_at)::DATE AS week_start,
       count(*) AS line_count, sum(amount) AS valor_despesas,
       count(*) FILTER (delay > 90) AS late_lines, sum(if(delay > 90, amount, 0)) AS late_amount,
       max(delay)::INTEGER AS max_delay_days
FROM (
    SELECT *, landed_at::DATE - last_day(make_date(ano, trimestre * 3, 1)) AS delay FROM kept_lines
)
GROUP BY ALL
