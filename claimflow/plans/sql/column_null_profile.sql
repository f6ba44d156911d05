-- Per table and column: rows, null values and '' values.
SELECT 'claims' AS table_name, 'id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "id" IS NULL) AS null_values, CAST(count(*) FILTER (WHERE "id" = '') AS BIGINT) AS empty_values FROM claims
UNION ALL SELECT 'claims' AS table_name, 'npi' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "npi" IS NULL) AS null_values, CAST(count(*) FILTER (WHERE "npi" = '') AS BIGINT) AS empty_values FROM claims
UNION ALL SELECT 'claims' AS table_name, 'ndc' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "ndc" IS NULL) AS null_values, CAST(count(*) FILTER (WHERE "ndc" = '') AS BIGINT) AS empty_values FROM claims
UNION ALL SELECT 'claims' AS table_name, 'price' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "price" IS NULL) AS null_values, CAST(count(*) FILTER (WHERE "price" = '') AS BIGINT) AS empty_values FROM claims
UNION ALL SELECT 'claims' AS table_name, 'quantity' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "quantity" IS NULL) AS null_values, CAST(0 AS BIGINT) AS empty_values FROM claims
UNION ALL SELECT 'claims' AS table_name, 'timestamp' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_values, CAST(0 AS BIGINT) AS empty_values FROM claims
UNION ALL SELECT 'claims' AS table_name, 'loaded_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "loaded_at" IS NULL) AS null_values, CAST(0 AS BIGINT) AS empty_values FROM claims
UNION ALL SELECT 'claims' AS table_name, 'src_file' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "src_file" IS NULL) AS null_values, CAST(count(*) FILTER (WHERE "src_file" = '') AS BIGINT) AS empty_values FROM claims
UNION ALL SELECT 'reverts' AS table_name, 'id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "id" IS NULL) AS null_values, CAST(count(*) FILTER (WHERE "id" = '') AS BIGINT) AS empty_values FROM reverts
UNION ALL SELECT 'reverts' AS table_name, 'claim_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "claim_id" IS NULL) AS null_values, CAST(count(*) FILTER (WHERE "claim_id" = '') AS BIGINT) AS empty_values FROM reverts
UNION ALL SELECT 'reverts' AS table_name, 'timestamp' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_values, CAST(0 AS BIGINT) AS empty_values FROM reverts
UNION ALL SELECT 'reverts' AS table_name, 'loaded_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "loaded_at" IS NULL) AS null_values, CAST(0 AS BIGINT) AS empty_values FROM reverts
UNION ALL SELECT 'reverts' AS table_name, 'src_file' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "src_file" IS NULL) AS null_values, CAST(count(*) FILTER (WHERE "src_file" = '') AS BIGINT) AS empty_values FROM reverts
UNION ALL SELECT 'pharmacies' AS table_name, 'chain' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "chain" IS NULL) AS null_values, CAST(count(*) FILTER (WHERE "chain" = '') AS BIGINT) AS empty_values FROM pharmacies
UNION ALL SELECT 'pharmacies' AS table_name, 'npi' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "npi" IS NULL) AS null_values, CAST(count(*) FILTER (WHERE "npi" = '') AS BIGINT) AS empty_values FROM pharmacies
