-- Reversals naming a claim id that no claim carries.
SELECT id, claim_id, count(*) AS revert_rows, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM reverts r
WHERE claim_id IS NOT NULL AND claim_id <> ''
  AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.id = r.claim_id)
GROUP BY id, claim_id
