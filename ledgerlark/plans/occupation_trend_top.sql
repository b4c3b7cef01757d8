-- Yearly row counts for the unfiltered top ten occupations, ties included.
WITH counts AS (SELECT occupation, COUNT(*) AS n FROM apprentice_snapshot GROUP BY occupation),
top_ AS (SELECT occupation FROM (SELECT occupation, RANK() OVER (ORDER BY n DESC) AS r FROM counts) WHERE r <= 10)
SELECT a.occupation, CAST(year(a.fiscal_year) AS INTEGER) AS year, COUNT(*) AS n
FROM apprentice_snapshot a
WHERE EXISTS (SELECT 1 FROM top_ t WHERE t.occupation IS NOT DISTINCT FROM a.occupation)
GROUP BY 1, 2
