-- Reversals timed before the claim they reverse.
WITH claim_time AS (
    SELECT id, min("timestamp") AS claim_timestamp FROM claims
    WHERE id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY id
)
SELECT DISTINCT r.id, r.claim_id, r."timestamp" AS revert_timestamp, c.claim_timestamp,
       (epoch_us(c.claim_timestamp) - epoch_us(r."timestamp")) / 3600000000.0 AS lead_hours
FROM reverts r JOIN claim_time c ON r.claim_id = c.id
WHERE r."timestamp" IS NOT NULL AND r."timestamp" < c.claim_timestamp
