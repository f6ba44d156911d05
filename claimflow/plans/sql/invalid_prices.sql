-- Valid claims from listed pharmacies whose price text is not a plain number.
SELECT id, npi, ndc, price, src_file
FROM claims
WHERE id IS NOT NULL AND id <> '' AND npi IS NOT NULL AND npi <> ''
      AND ndc IS NOT NULL AND ndc <> '' AND price IS NOT NULL AND price <> ''
      AND quantity IS NOT NULL AND "timestamp" IS NOT NULL
  AND NOT regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]+)?')
  AND npi IN (SELECT DISTINCT npi FROM pharmacies WHERE chain IS NOT NULL AND chain <> '' AND npi IS NOT NULL AND npi <> '')
