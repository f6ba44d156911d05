-- Claim ids arriving more than once: exact copies against changed versions.
SELECT id, count(*) AS rows,
       count(DISTINCT (id, npi, ndc, price, quantity, "timestamp", loaded_at, src_file)) AS distinct_rows,
       count(DISTINCT price) AS distinct_prices, count(DISTINCT src_file) AS files,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM claims WHERE id IS NOT NULL AND id <> ''
GROUP BY id HAVING count(*) > 1
