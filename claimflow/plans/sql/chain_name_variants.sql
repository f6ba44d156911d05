-- Chain names differing only in letter case or surrounding white space.
WITH named AS (
    SELECT chain, lower(regexp_replace(chain, '^\s+|\s+$', '', 'g')) AS folded
    FROM pharmacies WHERE chain IS NOT NULL
)
SELECT folded, list_sort(list(DISTINCT chain)) AS variants, count(*) AS rows
FROM named WHERE folded <> ''
GROUP BY folded HAVING count(DISTINCT chain) > 1
