-- Choice lists led by 'All', then the distinct non-NULL values in ascending order.
WITH listed AS (
  SELECT DISTINCT 'state' AS dimension, state AS value, CAST(NULL AS INTEGER) AS number
  FROM apprentice_snapshot WHERE state IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'occupation', occupation, CAST(NULL AS INTEGER)
  FROM apprentice_snapshot WHERE occupation IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'year', CAST(CAST(year(fiscal_year) AS INTEGER) AS VARCHAR), CAST(year(fiscal_year) AS INTEGER)
  FROM apprentice_snapshot WHERE fiscal_year IS NOT NULL
)
SELECT dimension, CAST(1 AS INTEGER) AS position, 'All' AS value
FROM (VALUES ('state'), ('occupation'), ('year')) AS d(dimension)
UNION ALL
SELECT dimension, CAST(ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY number, value) + 1 AS INTEGER), value
FROM listed
