WITH filled AS (
    SELECT id, npi, "timestamp" AS opened FROM claims
    WHERE id <> '' AND npi <> '' AND ndc <> '' AND price <> '' AND quantity IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", npi) = 1
),
reversed AS (
    SELECT claim_id AS id, min("timestamp") AS closed FROM reverts
    WHERE id <> '' AND claim_id <> '' AND "timestamp" IS NOT NULL GROUP BY claim_id
),
fills AS (SELECT npi, opened, closed FROM filled JOIN reversed USING (id) WHERE closed > opened),
moments AS (
    SELECT a.npi, a.opened AS moment, count(*) AS open_fills
    FROM (SELECT DISTINCT npi, opened FROM fills) a JOIN fills b ON a.npi = b.npi AND b.opened <= a.opened AND b.closed > a.opened
    GROUP BY a.npi, a.opened
),
peaks AS (SELECT * FROM moments QUALIFY row_number() OVER (PARTITION BY npi ORDER BY open_fills DESC, moment) = 1)
SELECT npi, (SELECT count(*) FROM fills f WHERE f.npi = peaks.npi) AS reversed_fills, open_fills AS most_open, moment AS peak_at FROM peaks
