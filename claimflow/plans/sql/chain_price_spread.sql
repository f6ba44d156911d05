-- Per drug: how far apart the cheapest and dearest chain means are.
WITH joined AS (
    SELECT c.ndc, c.quantity, nullif(p.chain, '') AS chain, CASE WHEN regexp_full_match(trim(c.price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(c.price) AS DECIMAL(20, 6)) END AS pr
    FROM claims c
    JOIN pharmacies p ON c.npi = p.npi
    WHERE p.npi IS NOT NULL AND p.npi <> ''
), means AS (
    SELECT ndc, chain, CAST((CAST(sum(pr) * 1000000 AS HUGEINT) + count(pr) * 5000) // (count(pr) * 10000) AS DOUBLE) / 100 AS m
    FROM joined GROUP BY ndc, chain HAVING count(pr) > 0
)
SELECT ndc, count(*) AS chains, min(m) AS min_avg_price, max(m) AS max_avg_price,
       CASE WHEN min(m) <> 0 THEN max(m) / min(m) END AS spread_ratio
FROM means GROUP BY ndc
