-- Rows read and valid per input, and rows of the metrics result.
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
)
SELECT 'pharmacies_read' AS stage, count(*) AS row_count FROM pharmacies
UNION ALL SELECT 'pharmacies_valid', count(*) FROM pharmacies WHERE chain IS NOT NULL AND chain <> '' AND npi IS NOT NULL AND npi <> ''
UNION ALL SELECT 'claims_read', count(*) FROM claims
UNION ALL SELECT 'claims_valid', count(*) FROM valid_claims
UNION ALL SELECT 'reverts_read', count(*) FROM reverts
UNION ALL SELECT 'reverts_valid', count(*) FROM reverts WHERE id IS NOT NULL AND id <> '' AND claim_id IS NOT NULL AND claim_id <> '' AND "timestamp" IS NOT NULL
UNION ALL SELECT 'metrics_written', count(*) FROM (SELECT DISTINCT npi, ndc FROM flagged)
