WITH RECURSIVE tokens AS (
    SELECT DISTINCT registro_operadora AS registro_ans, unnest([
        'self:' || registro_operadora,
        if(cnpj_valido, 'root:' || digits[1:8], NULL),
        'name:' || nullif(cleaned, '')
    ]) AS token
    FROM checked_registry
    WHERE registro_operadora IS NOT NULL
), links AS (
    SELECT DISTINCT one.registro_ans, other.registro_ans AS neighbour
    FROM tokens AS one JOIN tokens AS other USING (token)
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.registro_ans, links.neighbour
    FROM reachable JOIN links ON links.registro_ans = reachable.neighbour
)
SELECT registro_ans, min(neighbour) AS group_id, count(DISTINCT neighbour) AS group_size,
       coalesce(sum(valor_despesas), 0)::DECIMAL(38, 2) AS group_despesas
FROM reachable LEFT JOIN consolidate_claim_expenses ON reg_ans = neighbour
GROUP BY ALL
