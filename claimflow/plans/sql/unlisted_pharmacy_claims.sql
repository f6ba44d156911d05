-- Pharmacy codes on claims that the listing lacks.
SELECT npi, count(*) AS claims, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM claims
WHERE npi IS NOT NULL AND npi <> '' AND npi NOT IN (SELECT DISTINCT npi FROM pharmacies WHERE chain IS NOT NULL AND chain <> '' AND npi IS NOT NULL AND npi <> '')
GROUP BY npi
