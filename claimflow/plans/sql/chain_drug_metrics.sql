-- Claim metrics rolled up to chains: each claim counts once per chain listing its npi.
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
), listings AS (
    SELECT DISTINCT chain, npi FROM pharmacies WHERE chain IS NOT NULL AND chain <> '' AND npi IS NOT NULL AND npi <> ''
)
SELECT l.chain, f.ndc,
       count(*) AS fills,
       count(*) FILTER (WHERE f.is_reverted) AS reverted,
       CAST((CAST(sum(f.p) * 1000000 AS HUGEINT) + count(*) * 5000) // (count(*) * 10000) AS DOUBLE) / 100 AS avg_price,
       CAST(round(sum(f.p), 5) AS DOUBLE) AS total_price
FROM flagged f JOIN listings l ON f.npi = l.npi
GROUP BY l.chain, f.ndc
