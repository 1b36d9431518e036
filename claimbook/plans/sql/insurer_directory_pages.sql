SELECT registro_ans, cnpj, razao_social, uf,
       skipped // 10 + 1 AS page_no, (skipped % 10 + 1)::INTEGER AS slot, total,
       ceil(total / 10)::BIGINT AS page_count,
       page_no > 1 AS has_previous, page_no < page_count AS has_next
FROM (
    SELECT *, row_number() OVER (ORDER BY razao_social NULLS LAST, registro_ans) - 1 AS skipped,
           count(*) OVER () AS total
    FROM publish_insurers
)
