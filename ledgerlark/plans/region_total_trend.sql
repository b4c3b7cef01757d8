-- Least-squares line of yearly total against year per labelled region, from exact integer sums.
WITH points AS (
  SELECT CASE region WHEN '1' THEN 'Region 1 - Boston' WHEN '2' THEN 'Region 2 - Philadelphia' WHEN '3' THEN 'Region 3 - Atlanta' WHEN '4' THEN 'Region 4 - Dallas' WHEN '5' THEN 'Region 5 - Chicago' WHEN '6' THEN 'Region 6 - San Francisco' WHEN '8' THEN 'National Programs' ELSE region END AS region, CAST(year(fiscal_year) AS BIGINT) AS x,
         CAST(COALESCE(SUM(total_apprentice_number), 0) AS BIGINT) AS y
  FROM apprentice_snapshot
  WHERE fiscal_year IS NOT NULL
  GROUP BY 1, 2
), sums AS (
  SELECT region, COUNT(*) AS n, CAST(SUM(x) AS BIGINT) AS sx, CAST(SUM(y) AS BIGINT) AS sy,
         CAST(SUM(x * x) AS BIGINT) AS sxx, CAST(SUM(x * y) AS BIGINT) AS sxy, MAX(x) AS last_year
  FROM points
  GROUP BY region
), fitted AS (
  SELECT *, CASE WHEN n > 1 THEN CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE)
                 ELSE 0.0 END AS slope
  FROM sums
), line AS (
  SELECT *, (CAST(sy AS DOUBLE) - slope * CAST(sx AS DOUBLE)) / CAST(n AS DOUBLE) AS intercept
  FROM fitted
)
SELECT region, CAST(n AS BIGINT) AS n_years, slope, intercept, CAST(last_year + 1 AS INTEGER) AS next_year,
       intercept + slope * CAST(CAST(last_year + 1 AS INTEGER) AS DOUBLE) AS projected_total
FROM line
