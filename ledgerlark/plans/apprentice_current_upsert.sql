-- One current row per apprentice number: latest fiscal year, smallest status at it, record count.
WITH r AS (SELECT * FROM apprentice_snapshot WHERE apprentice_number IS NOT NULL),
latest AS (
  SELECT apprentice_number, MAX(fiscal_year) AS latest_fiscal_year, COUNT(*) AS n_records
  FROM r GROUP BY apprentice_number
), status_ AS (
  SELECT r.apprentice_number, MIN(r.apprentice_status_code) AS apprentice_status_code
  FROM r JOIN latest l ON r.apprentice_number = l.apprentice_number
   AND (r.fiscal_year = l.latest_fiscal_year OR l.latest_fiscal_year IS NULL)
  GROUP BY r.apprentice_number
)
SELECT l.apprentice_number, l.latest_fiscal_year, s.apprentice_status_code, l.n_records
FROM latest l LEFT JOIN status_ s ON s.apprentice_number = l.apprentice_number
