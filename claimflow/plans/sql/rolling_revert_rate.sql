-- Seven-day sliding revert rate of valid fills at listed pharmacies.
WITH valid_claims AS (
    SELECT id, npi, ndc, "timestamp", coalesce(CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(price) AS DECIMAL(20, 6)) END, 0) AS p
    FROM claims
    WHERE id IS NOT NULL AND id <> '' AND npi IS NOT NULL AND npi <> ''
      AND ndc IS NOT NULL AND ndc <> '' AND price IS NOT NULL AND price <> ''
      AND quantity IS NOT NULL AND "timestamp" IS NOT NULL
), listed AS (
    SELECT DISTINCT npi FROM pharmacies WHERE chain IS NOT NULL AND chain <> '' AND npi IS NOT NULL AND npi <> ''
), reverted AS (
    SELECT DISTINCT claim_id FROM reverts
    WHERE id IS NOT NULL AND id <> '' AND claim_id IS NOT NULL AND claim_id <> '' AND "timestamp" IS NOT NULL
), flagged AS (
    SELECT c.*, r.claim_id IS NOT NULL AS is_reverted
    FROM valid_claims c
    JOIN listed l ON c.npi = l.npi
    LEFT JOIN reverted r ON c.id = r.claim_id
), daily AS (
    SELECT CAST("timestamp" AS DATE) AS day, count(*) AS fills,
           count(*) FILTER (WHERE is_reverted) AS reverted
    FROM flagged GROUP BY 1
), calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day) + 6, INTERVAL 1 DAY)) AS DATE) AS window_end FROM daily
)
SELECT c.window_end,
       CAST(coalesce(sum(d.fills), 0) AS BIGINT) AS fills,
       CAST(coalesce(sum(d.reverted), 0) AS BIGINT) AS reverted,
       CASE WHEN coalesce(sum(d.fills), 0) > 0 THEN sum(d.reverted) / sum(d.fills) END AS revert_rate
FROM calendar c
LEFT JOIN daily d ON d.day BETWEEN c.window_end - 6 AND c.window_end
GROUP BY c.window_end
