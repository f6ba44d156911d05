-- One current version per claim id: latest arrival, then greatest file, then greatest price text.
SELECT id, npi, ndc, price, quantity, "timestamp", loaded_at, src_file
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, src_file DESC, price DESC NULLS LAST,
                                 npi DESC NULLS LAST, ndc DESC NULLS LAST, quantity DESC NULLS LAST, "timestamp" DESC NULLS LAST) AS rn
    FROM claims WHERE id IS NOT NULL AND id <> ''
) WHERE rn = 1
