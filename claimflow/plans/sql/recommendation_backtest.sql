-- Whether a month's two cheapest chains per drug are still the cheapest in the next month.
WITH joined AS (
    SELECT CAST(date_trunc('month', c.timestamp) AS DATE) AS month, c.ndc, nullif(p.chain, '') AS chain,
           CASE WHEN regexp_full_match(trim(c.price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(c.price) AS DECIMAL(20, 6)) END AS pr
    FROM claims c
    JOIN pharmacies p ON c.npi = p.npi
    WHERE p.npi <> '' AND c.timestamp IS NOT NULL
), means AS (
    SELECT month, ndc, chain, CAST((CAST(sum(pr) * 1000000 AS HUGEINT) + count(pr) * 5000) // (count(pr) * 10000) AS DOUBLE) / 100 AS mean
    FROM joined GROUP BY month, ndc, chain HAVING count(pr) > 0
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY month, ndc ORDER BY mean) AS position FROM means
), later AS (
    SELECT month, ndc, min(mean) AS lowest_price FROM means GROUP BY month, ndc
)
SELECT r.month, r.ndc, count(*) AS recommended, count(*) FILTER (n.position <= 2) AS kept, min(n.mean) AS recommended_price, l.lowest_price
FROM ranked r
JOIN later l ON l.month = r.month + INTERVAL 1 MONTH AND l.ndc IS NOT DISTINCT FROM r.ndc
LEFT JOIN ranked n ON n.month = l.month AND n.ndc IS NOT DISTINCT FROM r.ndc AND n.chain IS NOT DISTINCT FROM r.chain
WHERE r.position <= 2
GROUP BY r.month, r.ndc, l.lowest_price
