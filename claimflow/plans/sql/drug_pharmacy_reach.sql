-- Per drug: claim rows, distinct dispensing pharmacies and distinct chains.
WITH coded AS (
    SELECT ndc, npi FROM claims WHERE ndc IS NOT NULL AND ndc <> ''
), chains_of AS (
    SELECT DISTINCT npi, chain FROM pharmacies WHERE chain IS NOT NULL AND chain <> '' AND npi IS NOT NULL AND npi <> ''
), reach AS (
    SELECT c.ndc, count(DISTINCT c.npi) AS pharmacies, count(DISTINCT p.chain) AS chains
    FROM (SELECT DISTINCT ndc, npi FROM coded WHERE npi IS NOT NULL AND npi <> '') c
    LEFT JOIN chains_of p ON c.npi = p.npi
    GROUP BY c.ndc
)
SELECT f.ndc, f.fills, coalesce(r.pharmacies, 0) AS pharmacies, coalesce(r.chains, 0) AS chains
FROM (SELECT ndc, count(*) AS fills FROM coded GROUP BY ndc) f
LEFT JOIN reach r ON f.ndc = r.ndc
