-- Every input row lacking a required field, with the names it lacks in declared order.
WITH c AS (
    SELECT 'claims' AS dataset, id AS record_id, src_file,
           list_filter([CASE WHEN id IS NULL OR id = '' THEN 'id' END,
                        CASE WHEN npi IS NULL OR npi = '' THEN 'npi' END,
                        CASE WHEN ndc IS NULL OR ndc = '' THEN 'ndc' END,
                        CASE WHEN price IS NULL OR price = '' THEN 'price' END,
                        CASE WHEN quantity IS NULL THEN 'quantity' END,
                        CASE WHEN "timestamp" IS NULL THEN 'timestamp' END], lambda x: x IS NOT NULL) AS missing
    FROM claims
), r AS (
    SELECT 'reverts', id, src_file,
           list_filter([CASE WHEN id IS NULL OR id = '' THEN 'id' END,
                        CASE WHEN claim_id IS NULL OR claim_id = '' THEN 'claim_id' END,
                        CASE WHEN "timestamp" IS NULL THEN 'timestamp' END], lambda x: x IS NOT NULL)
    FROM reverts
), p AS (
    SELECT 'pharmacies', npi, CAST(NULL AS VARCHAR),
           list_filter([CASE WHEN chain IS NULL OR chain = '' THEN 'chain' END,
                        CASE WHEN npi IS NULL OR npi = '' THEN 'npi' END], lambda x: x IS NOT NULL)
    FROM pharmacies
)
SELECT * FROM (SELECT * FROM c UNION ALL SELECT * FROM r UNION ALL SELECT * FROM p)
WHERE len(missing) > 0
