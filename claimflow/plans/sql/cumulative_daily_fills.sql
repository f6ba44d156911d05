-- Per drug and day: fills that day and the running total since the drug's first day.
WITH valid_claims AS (
    SELECT id, npi, ndc, "timestamp", coalesce(CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(price) AS DECIMAL(20, 6)) END, 0) AS p
    FROM claims
    WHERE id IS NOT NULL AND id <> '' AND npi IS NOT NULL AND npi <> ''
      AND ndc IS NOT NULL AND ndc <> '' AND price IS NOT NULL AND price <> ''
      AND quantity IS NOT NULL AND "timestamp" IS NOT NULL
), listed AS (
    SELECT DISTINCT npi FROM pharmacies WHERE chain IS NOT NULL AND chain <> '' AND npi IS NOT NULL AND npi <> ''
), listed_claims AS (
    SELECT c.* FROM valid_claims c WHERE c.npi IN (SELECT npi FROM listed)
), daily AS (
    SELECT ndc, CAST("timestamp" AS DATE) AS day, count(*) AS fills FROM listed_claims GROUP BY 1, 2
)
SELECT ndc, day, fills,
       CAST(sum(fills) OVER (PARTITION BY ndc ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_fills
FROM daily
