SELECT table_name, rows_offered, rows_offered - fitting AS rows_violating,
       rows_offered = fitting AS loaded,
       if(rows_offered = fitting, fitting, 0) AS rows_in_table
FROM (
    SELECT 'operadoras' AS table_name, count(*) AS rows_offered,
           (SELECT count(*) FROM publish_insurers) AS fitting
    FROM insurer_registry
    UNION ALL
    SELECT 'despesas_estatisticas', count(*), count(*) FILTER (fits) FROM trimmed_report
)
