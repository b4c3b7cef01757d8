-- Total per labelled region and year with the total of the region's previous row.
WITH totals AS (
  SELECT CASE region WHEN '1' THEN 'Region 1 - Boston' WHEN '2' THEN 'Region 2 - Philadelphia' WHEN '3' THEN 'Region 3 - Atlanta' WHEN '4' THEN 'Region 4 - Dallas' WHEN '5' THEN 'Region 5 - Chicago' WHEN '6' THEN 'Region 6 - San Francisco' WHEN '8' THEN 'National Programs' ELSE region END AS region, CAST(year(fiscal_year) AS INTEGER) AS year,
         CAST(COALESCE(SUM(total_apprentice_number), 0) AS BIGINT) AS total
  FROM apprentice_snapshot
  GROUP BY 1, 2
)
SELECT region, year, total, LAG(total) OVER (PARTITION BY region ORDER BY year ASC NULLS LAST) AS previous_total
FROM totals
