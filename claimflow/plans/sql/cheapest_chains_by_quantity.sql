-- The two cheapest chains per drug and dispensed quantity, ties included.
WITH joined AS (
    SELECT c.ndc, c.quantity, nullif(p.chain, '') AS chain, CASE WHEN regexp_full_match(trim(c.price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(c.price) AS DECIMAL(20, 6)) END AS pr
    FROM claims c
    JOIN pharmacies p ON c.npi = p.npi
    WHERE p.npi IS NOT NULL AND p.npi <> ''
), means AS (
    SELECT ndc, quantity, chain, CAST((CAST(sum(pr) * 1000000 AS HUGEINT) + count(pr) * 5000) // (count(pr) * 10000) AS DOUBLE) / 100 AS avg_price
    FROM joined WHERE quantity IS NOT NULL
    GROUP BY ndc, quantity, chain HAVING count(pr) > 0
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY ndc, quantity ORDER BY avg_price) AS INTEGER) AS position FROM means
)
SELECT ndc, quantity, chain, avg_price, position FROM ranked WHERE position <= 2
