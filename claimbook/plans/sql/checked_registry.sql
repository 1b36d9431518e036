-- Every registry row with its repaired names and the verdict on its tax ID.
WITH named AS (
    SELECT insurer_registry.*, repaired, cleaned, regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits
    FROM insurer_registry LEFT JOIN name_repairs ON raw_name = razao_social
), weighed AS (
    -- From the right, the weights run 2 to 9 and start again.
    SELECT *,
           list_sum([(ascii(digits[13 - i]) - 48) * (2 + (i - 1) % 8) FOR i IN range(1, 13)]) % 11
               AS first_rest,
           list_sum([(ascii(digits[14 - i]) - 48) * (2 + (i - 1) % 8) FOR i IN range(1, 14)]) % 11
               AS second_rest
    FROM named
)
SELECT *,
       CASE
           WHEN digits IS NULL THEN 'missing'
           WHEN length(digits) <> 14 THEN 'length'
           WHEN replace(digits, digits[1], '') = '' THEN 'all_equal'
           WHEN digits[13] <> if(first_rest < 2, 0, 11 - first_rest)::VARCHAR THEN 'first_digit'
           WHEN digits[14] <> if(second_rest < 2, 0, 11 - second_rest)::VARCHAR THEN 'second_digit'
           ELSE 'ok'
       END AS verdict,
       verdict = 'ok' AS cnpj_valido
FROM weighed
