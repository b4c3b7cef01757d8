-- Apprentices of each start year that had completed or cancelled after each number of years.
WITH dates AS (
  SELECT apprentice_number, MAX(fiscal_year) AS latest, year(MIN(start_date)) AS start_year, year(MAX(exit_date)) AS exit_year
  FROM apprentice_snapshot WHERE apprentice_number IS NOT NULL GROUP BY 1
), people AS (
  SELECT d.apprentice_number, d.start_year, d.exit_year, MIN(s.apprentice_status_code) AS status
  FROM dates d JOIN apprentice_snapshot s
    ON s.apprentice_number = d.apprentice_number AND (s.fiscal_year = d.latest OR d.latest IS NULL)
  WHERE d.start_year IS NOT NULL GROUP BY 1, 2, 3
), ended AS (
  SELECT start_year, status,
         CASE WHEN status IN ('CO', 'CA') AND exit_year IS NOT NULL THEN GREATEST(exit_year - start_year, 0) END AS took
  FROM people
), spans AS (SELECT start_year, COALESCE(MAX(took), 0) AS last FROM ended GROUP BY 1),
years AS (SELECT start_year, UNNEST(RANGE(0, last + 1)) AS elapsed_years FROM spans)
SELECT y.start_year, y.elapsed_years, COUNT(*) AS n_apprentices,
       COUNT(*) FILTER (status = 'CO' AND took <= y.elapsed_years) AS n_completed,
       COUNT(*) FILTER (status = 'CA' AND took <= y.elapsed_years) AS n_cancelled,
       CAST(COUNT(*) FILTER (status = 'CO' AND took <= y.elapsed_years) AS DOUBLE) / COUNT(*) AS completion_rate
FROM years y JOIN ended e ON e.start_year = y.start_year
GROUP BY 1, 2
