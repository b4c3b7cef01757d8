-- Periods of unchanged status per apprentice, over the smallest status code of each fiscal-year date.
WITH dates AS (
  SELECT apprentice_number, fiscal_year, MIN(apprentice_status_code) AS status, COUNT(*) AS n
  FROM apprentice_snapshot WHERE apprentice_number IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY 1, 2
), marked AS (
  SELECT *, CASE WHEN ROW_NUMBER() OVER w > 1 AND status IS NOT DISTINCT FROM LAG(status) OVER w THEN 0 ELSE 1 END AS starts
  FROM dates WINDOW w AS (PARTITION BY apprentice_number ORDER BY fiscal_year)
), numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY apprentice_number ORDER BY fiscal_year) AS period FROM marked
), periods AS (
  SELECT apprentice_number, MIN(fiscal_year) AS valid_from, MIN(status) AS apprentice_status_code, CAST(SUM(n) AS BIGINT) AS n_records
  FROM numbered GROUP BY apprentice_number, period
)
SELECT apprentice_number, valid_from, LEAD(valid_from) OVER (PARTITION BY apprentice_number ORDER BY valid_from) AS valid_to,
       apprentice_status_code, n_records
FROM periods
