-- Each chain's share of a drug's valid fills at listed pharmacies.
WITH valid_claims AS (
    SELECT id, npi, ndc, "timestamp", coalesce(CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(price) AS DECIMAL(20, 6)) END, 0) AS p
    FROM claims
    WHERE id IS NOT NULL AND id <> '' AND npi IS NOT NULL AND npi <> ''
      AND ndc IS NOT NULL AND ndc <> '' AND price IS NOT NULL AND price <> ''
      AND quantity IS NOT NULL AND "timestamp" IS NOT NULL
), listed AS (
    SELECT DISTINCT npi FROM pharmacies WHERE chain IS NOT NULL AND chain <> '' AND npi IS NOT NULL AND npi <> ''
), listed_claims AS (
    SELECT c.* FROM valid_claims c WHERE c.npi IN (SELECT npi FROM listed)
), listings AS (
    SELECT DISTINCT chain, npi FROM pharmacies WHERE chain IS NOT NULL AND chain <> '' AND npi IS NOT NULL AND npi <> ''
), per_chain AS (
    SELECT c.ndc, l.chain, count(*) AS fills FROM listed_claims c JOIN listings l ON c.npi = l.npi GROUP BY 1, 2
), per_drug AS (
    SELECT ndc, count(*) AS drug_fills FROM listed_claims GROUP BY ndc
)
SELECT pc.ndc, pc.chain, pc.fills, pc.fills / pd.drug_fills AS share
FROM per_chain pc JOIN per_drug pd ON pc.ndc = pd.ndc
