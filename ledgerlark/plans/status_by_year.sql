-- Rows per calendar year and labelled status, with the share of the year's rows.
WITH counts AS (
  SELECT CAST(year(fiscal_year) AS INTEGER) AS year, CASE apprentice_status_code WHEN 'CA' THEN 'Cancelled' WHEN 'RE' THEN 'Registered' WHEN 'CO' THEN 'Completed' ELSE apprentice_status_code END AS apprentice_status, COUNT(*) AS n
  FROM apprentice_snapshot
  GROUP BY 1, 2
)
SELECT year, apprentice_status, n,
       CAST(n AS DOUBLE) / CAST(SUM(n) OVER (PARTITION BY year) AS DOUBLE) AS share
FROM counts
