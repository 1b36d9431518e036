-- Every name of the registry and its downloads, repaired and then trimmed.
SELECT raw_name, repaired,
       regexp_replace(repaired, '^[\pZ\t-\r\x1C-\x1F\x85]+|[\pZ\t-\r\x1C-\x1F\x85]+$', '', 'g')
           AS cleaned
FROM (
    SELECT raw_name, coalesce(
        CASE WHEN regexp_full_match(raw_name, '[\x00-\xFF]+') THEN try(decode(unhex(array_to_string(
            [printf('%02x', unicode(letter)) FOR letter IN regexp_extract_all(raw_name, '(?s).')],
            ''
        )))) END,
        raw_name
    ) AS repaired
    FROM (
        SELECT razao_social AS raw_name FROM insurer_registry
        UNION
        SELECT razao_social FROM registry_snapshots
    )
)
