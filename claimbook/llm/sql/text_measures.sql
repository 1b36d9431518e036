WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
listed AS (
    SELECT row_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
),
passages AS (
    SELECT row_id, place, string_agg(word, ' ') OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS passage
    FROM listed
    QUALIFY place + 8 <= n_words
),
windows AS (
    SELECT row_id, place FROM passages QUALIFY count(*) OVER (PARTITION BY row_id, passage) > 1
),
repeats AS (
    SELECT row_id, count(DISTINCT place + step) AS n_repeat_words
    FROM windows, range(8) AS steps(step)
    GROUP BY row_id
),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       len(words) < 20 OR 100 * coalesce(repeats.n_repeat_words, 0) > 30 * len(words) AS base_failed
FROM lined LEFT JOIN repeats USING (row_id)
