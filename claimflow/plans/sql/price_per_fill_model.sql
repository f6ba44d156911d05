-- Per drug: least-squares line of price on quantity.
WITH rows AS (
    SELECT ndc, quantity AS x, CAST(CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(price) AS DECIMAL(20, 6)) END AS DOUBLE) AS y
    FROM claims WHERE ndc IS NOT NULL AND ndc <> '' AND quantity IS NOT NULL
), fit AS (
    SELECT ndc, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           regr_r2(y, x) AS r2, avg(y) AS mean_y, min(x) <> max(x) AS has_slope, min(y) <> max(y) AS varies
    FROM rows WHERE y IS NOT NULL GROUP BY ndc
)
SELECT ndc, n, CASE WHEN has_slope THEN intercept ELSE mean_y END AS intercept,
       CASE WHEN has_slope THEN slope END AS slope,
       CASE WHEN has_slope AND varies THEN r2 END AS r2
FROM fit
