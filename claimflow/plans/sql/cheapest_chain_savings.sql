-- What each drug's fills cost, and would have cost at the cheapest chain for their quantity.
WITH listings AS (
    SELECT DISTINCT chain, npi FROM pharmacies WHERE chain <> '' AND npi <> ''
), fills AS (
    SELECT npi, ndc, quantity, CAST(trim(price) AS DECIMAL(20, 6)) AS price
    FROM claims
    WHERE id <> '' AND npi <> '' AND ndc <> '' AND price <> '' AND quantity IS NOT NULL AND "timestamp" IS NOT NULL
      AND regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]+)?')
      AND npi IN (SELECT npi FROM listings)
), chain_prices AS (
    SELECT ndc, quantity, chain,
           CAST((CAST(sum(price) * 1000000 AS HUGEINT) + count(*) * 5000) // (count(*) * 10000) AS DECIMAL(20, 2)) / 100 AS mean
    FROM fills JOIN listings USING (npi)
    GROUP BY ALL
), lowest AS (
    SELECT ndc, quantity, CAST(min(mean) AS DECIMAL(20, 2)) AS lowest FROM chain_prices GROUP BY ALL
)
SELECT ndc, count(*) AS fills,
       CAST(round(sum(price), 2) AS DECIMAL(20, 2)) AS paid,
       CAST(sum(lowest) AS DECIMAL(20, 2)) AS lowest_cost,
       CAST(round(sum(price), 2) AS DECIMAL(20, 2)) - CAST(sum(lowest) AS DECIMAL(20, 2)) AS savings
FROM fills JOIN lowest USING (ndc, quantity)
GROUP BY ndc
