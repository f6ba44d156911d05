-- Per claims batch file: rows, valid rows, unparsable prices and arrival span.
SELECT src_file, count(*) AS rows,
       count(*) FILTER (WHERE id IS NOT NULL AND id <> '' AND npi IS NOT NULL AND npi <> ''
      AND ndc IS NOT NULL AND ndc <> '' AND price IS NOT NULL AND price <> ''
      AND quantity IS NOT NULL AND "timestamp" IS NOT NULL) AS valid,
       count(*) FILTER (WHERE price IS NOT NULL AND price <> '' AND NOT regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]+)?')) AS bad_prices,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM claims GROUP BY src_file
