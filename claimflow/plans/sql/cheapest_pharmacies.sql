-- Per drug: the three listed pharmacies with the lowest rounded mean price, ties included.
WITH priced AS (
    SELECT npi, ndc, CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(price) AS DECIMAL(20, 6)) END AS pr FROM claims WHERE ndc IS NOT NULL AND ndc <> ''
), means AS (
    SELECT ndc, npi, CAST((CAST(sum(pr) * 1000000 AS HUGEINT) + count(*) * 5000) // (count(*) * 10000) AS DOUBLE) / 100 AS avg_price
    FROM priced
    WHERE pr IS NOT NULL AND npi IN (SELECT DISTINCT npi FROM pharmacies WHERE chain IS NOT NULL AND chain <> '' AND npi IS NOT NULL AND npi <> '')
    GROUP BY ndc, npi
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY ndc ORDER BY avg_price) AS INTEGER) AS position FROM means
)
SELECT ndc, npi, avg_price, position FROM ranked WHERE position <= 3
