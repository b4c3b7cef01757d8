-- Total per stored state and year, the previous row's total and the percent growth.
WITH totals AS (
  SELECT state, CAST(year(fiscal_year) AS INTEGER) AS year,
         CAST(COALESCE(SUM(total_apprentice_number), 0) AS BIGINT) AS total
  FROM apprentice_snapshot
  GROUP BY 1, 2
), previous AS (
  SELECT state, year, total,
         LAG(total) OVER (PARTITION BY state ORDER BY year ASC NULLS LAST) AS previous_total
  FROM totals
)
SELECT state, year, total, previous_total,
       CASE WHEN previous_total IS NULL OR previous_total = 0 THEN NULL
            ELSE CAST(total - previous_total AS DOUBLE) / CAST(previous_total AS DOUBLE) * 100.0
       END AS yoy_growth_percent
FROM previous
