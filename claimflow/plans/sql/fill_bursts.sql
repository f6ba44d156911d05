WITH fills AS (SELECT DISTINCT npi, id, "timestamp" AS moment FROM claims WHERE npi <> '' AND id <> '' AND "timestamp" IS NOT NULL),
starts AS (
    SELECT npi, moment, CASE WHEN moment - lag(moment) OVER (PARTITION BY npi ORDER BY moment) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS anew
    FROM fills
),
numbered AS (SELECT npi, moment, sum(anew) OVER (PARTITION BY npi ORDER BY moment ROWS UNBOUNDED PRECEDING) AS burst FROM starts)
SELECT npi, min(moment) AS burst_start, max(moment) AS burst_end, count(*) AS fills
FROM numbered GROUP BY npi, burst HAVING count(*) >= 2
