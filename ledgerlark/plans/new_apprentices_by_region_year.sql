-- New apprentices and rows per labelled region and calendar year of fiscal_year.
SELECT CASE region WHEN '1' THEN 'Region 1 - Boston' WHEN '2' THEN 'Region 2 - Philadelphia' WHEN '3' THEN 'Region 3 - Atlanta' WHEN '4' THEN 'Region 4 - Dallas' WHEN '5' THEN 'Region 5 - Chicago' WHEN '6' THEN 'Region 6 - San Francisco' WHEN '8' THEN 'National Programs' ELSE region END AS region, CAST(year(fiscal_year) AS INTEGER) AS year,
       CAST(COALESCE(SUM(new_apprentice), 0) AS BIGINT) AS new_apprentices, COUNT(*) AS n
FROM apprentice_snapshot
GROUP BY 1, 2
