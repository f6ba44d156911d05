-- Pharmacy and drug codes not of the standard digit form, with their counts.
SELECT 'npi' AS field, npi AS value, count(*) AS rows FROM claims
WHERE npi IS NOT NULL AND npi <> '' AND NOT regexp_full_match(npi, '[0-9]{10}')
GROUP BY npi
UNION ALL
SELECT 'ndc', ndc, count(*) FROM claims
WHERE ndc IS NOT NULL AND ndc <> '' AND NOT regexp_full_match(ndc, '[0-9]{11}')
GROUP BY ndc
