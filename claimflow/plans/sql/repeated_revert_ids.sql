-- Revert ids in more than one row, with how their claims and times differ.
SELECT id, count(*) AS rows, count(DISTINCT claim_id) AS distinct_claim_ids,
       count(DISTINCT "timestamp") AS distinct_timestamps,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(*) - count(DISTINCT (id, claim_id, "timestamp", loaded_at, src_file)) AS exact_copies
FROM reverts GROUP BY id HAVING count(*) > 1
