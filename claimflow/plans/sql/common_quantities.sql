-- The five most frequent quantities per drug, most frequent first, smaller quantity on ties.
WITH counts AS (
    SELECT ndc, quantity, count(*) AS cnt
    FROM claims
    WHERE quantity IS NOT NULL
    GROUP BY ndc, quantity
), ranked AS (
    SELECT ndc, quantity,
           row_number() OVER (PARTITION BY ndc ORDER BY cnt DESC, quantity) AS pos
    FROM counts
), drugs AS (
    SELECT DISTINCT ndc FROM claims
)
SELECT d.ndc,
       coalesce(list(r.quantity ORDER BY r.pos) FILTER (WHERE r.quantity IS NOT NULL), []::DOUBLE[]) AS top_quantities
FROM drugs d
LEFT JOIN ranked r ON r.ndc IS NOT DISTINCT FROM d.ndc AND r.pos <= 5
GROUP BY d.ndc
