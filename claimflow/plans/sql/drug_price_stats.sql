-- Per drug: count, range, exact mean and sample deviation of parsable prices.
WITH priced AS (
    SELECT ndc, CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(price) AS DECIMAL(20, 6)) END AS pr FROM claims WHERE ndc IS NOT NULL AND ndc <> ''
)
SELECT ndc, count(*) AS priced_fills, CAST(min(pr) AS DECIMAL(20, 6)) AS min_price,
       CAST(max(pr) AS DECIMAL(20, 6)) AS max_price,
       CAST(sum(pr) AS DOUBLE) / count(*) AS mean_price,
       stddev_samp(CAST(pr AS DOUBLE)) AS stddev_price
FROM priced WHERE pr IS NOT NULL GROUP BY ndc
