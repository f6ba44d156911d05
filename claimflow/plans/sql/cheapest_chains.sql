-- The two cheapest chains per drug by rounded mean price, ties included.
WITH joined AS (
    SELECT c.ndc, nullif(p.chain, '') AS chain,
           CASE WHEN regexp_full_match(trim(c.price), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(c.price) AS DECIMAL(20, 6)) END AS pr
    FROM claims c
    JOIN pharmacies p ON c.npi = p.npi
    WHERE p.npi IS NOT NULL AND p.npi <> ''
), means AS (
    SELECT ndc, chain,
           CAST((CAST(sum(pr) * 1000000 AS HUGEINT) + count(pr) * 5000) // (count(pr) * 10000) AS DOUBLE) / 100 AS mean_price
    FROM joined
    GROUP BY ndc, chain
    HAVING count(pr) > 0
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY ndc ORDER BY mean_price) AS pos FROM means
)
SELECT ndc,
       list({'name': chain, 'avg_price': mean_price} ORDER BY mean_price, chain NULLS FIRST) AS chains
FROM ranked
WHERE pos <= 2
GROUP BY ndc
