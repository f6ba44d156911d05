-- Pharmacy codes listed more than once, and whether the chains disagree.
SELECT npi, count(*) AS rows,
       coalesce(list_sort(list(DISTINCT chain) FILTER (WHERE chain IS NOT NULL)), []::VARCHAR[]) AS chains,
       count(DISTINCT chain) > 1 AS conflict
FROM pharmacies WHERE npi IS NOT NULL AND npi <> ''
GROUP BY npi HAVING count(*) > 1
