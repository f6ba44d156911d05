-- Metrics-implied chain mean against the cheapest-chains mean, per drug and chain.
WITH valid_claims AS (
    SELECT npi, ndc, coalesce(CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(price) AS DECIMAL(20, 6)) END, 0) AS p FROM claims WHERE id IS NOT NULL AND id <> '' AND npi IS NOT NULL AND npi <> ''
      AND ndc IS NOT NULL AND ndc <> '' AND price IS NOT NULL AND price <> ''
      AND quantity IS NOT NULL AND "timestamp" IS NOT NULL
), listings AS (
    SELECT DISTINCT chain, npi FROM pharmacies WHERE chain IS NOT NULL AND chain <> '' AND npi IS NOT NULL AND npi <> ''
), metrics_side AS (
    SELECT c.ndc, l.chain, CAST((CAST(sum(c.p) * 1000000 AS HUGEINT) + count(*) * 5000) // (count(*) * 10000) AS DOUBLE) / 100 AS metrics_avg
    FROM valid_claims c JOIN listings l ON c.npi = l.npi GROUP BY 1, 2
), joined AS (
    SELECT c.ndc, c.quantity, nullif(p.chain, '') AS chain, CASE WHEN regexp_full_match(trim(c.price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(c.price) AS DECIMAL(20, 6)) END AS pr
    FROM claims c
    JOIN pharmacies p ON c.npi = p.npi
    WHERE p.npi IS NOT NULL AND p.npi <> ''
), chains_side AS (
    SELECT ndc, chain,
           CASE WHEN count(pr) > 0 THEN CAST((CAST(sum(pr) * 1000000 AS HUGEINT) + count(pr) * 5000) // (count(pr) * 10000) AS DOUBLE) / 100 END AS chains_avg
    FROM joined WHERE ndc IS NOT NULL AND ndc <> '' AND chain IS NOT NULL
    GROUP BY ndc, chain
)
SELECT coalesce(m.ndc, c.ndc) AS ndc, coalesce(m.chain, c.chain) AS chain, m.metrics_avg, c.chains_avg,
       c.chains_avg - m.metrics_avg AS difference
FROM metrics_side m FULL OUTER JOIN chains_side c ON m.ndc = c.ndc AND m.chain = c.chain
