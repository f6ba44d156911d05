-- Fills known by the end of each month and the total to expect, from how earlier months grew.
WITH fills AS (
    SELECT year("timestamp") * 12 + month("timestamp") - 1 AS m, year(loaded_at) * 12 + month(loaded_at) - 1 AS arrival
    FROM claims
    WHERE id <> '' AND npi <> '' AND ndc <> '' AND price <> '' AND quantity IS NOT NULL AND "timestamp" IS NOT NULL
      AND npi IN (SELECT npi FROM pharmacies WHERE chain <> '' AND npi <> '')
), counts AS (
    SELECT m, greatest(arrival - m, 0) AS age, count(*) AS n FROM fills GROUP BY ALL
), months AS (
    SELECT DISTINCT m FROM fills
), seen AS (
    SELECT DISTINCT arrival AS t FROM fills
), ages AS (
    SELECT unnest(range(0, (SELECT max(t) FROM seen) - (SELECT min(m) FROM months) + 2)) AS a
), known AS (
    SELECT months.m, a, coalesce(sum(n), 0) AS n
    FROM months CROSS JOIN ages LEFT JOIN counts ON counts.m = months.m AND age <= a
    GROUP BY ALL
), growth AS (
    SELECT t, k.a, CASE WHEN sum(k.n) > 0 THEN sum(l.n) / sum(k.n) ELSE 1 END AS g
    FROM seen JOIN known k ON k.m + k.a + 1 <= t JOIN known l ON l.m = k.m AND l.a = k.a + 1
    GROUP BY ALL
)
SELECT make_date(CAST(t // 12 AS INT), CAST(t % 12 + 1 AS INT), 1) AS as_of_month,
       make_date(CAST(m // 12 AS INT), CAST(m % 12 + 1 AS INT), 1) AS fill_month,
       CAST(n AS BIGINT) AS arrived,
       CAST(n * coalesce((SELECT product(g) FROM growth WHERE growth.t = seen.t AND growth.a >= known.a), 1) AS DOUBLE) AS expected_total
FROM seen JOIN known ON known.a = t - m
WHERE n > 0
