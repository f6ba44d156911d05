-- For every claim id: whether it was reversed, by how many reversals and when first.
WITH ids AS (SELECT DISTINCT id FROM claims WHERE id IS NOT NULL AND id <> ''),
per_claim AS (
    SELECT claim_id, count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND id <> '') AS revert_ids,
           min("timestamp") AS first_revert_at
    FROM reverts WHERE claim_id IS NOT NULL GROUP BY claim_id
)
SELECT i.id, coalesce(p.revert_ids, 0) > 0 AS reverted, coalesce(p.revert_ids, 0) AS revert_ids, p.first_revert_at
FROM ids i LEFT JOIN per_claim p ON i.id = p.claim_id
