-- Unfiltered row count per fiscal-year date, numbered in date order with NULL last.
WITH counts AS (SELECT fiscal_year, COUNT(*) AS n FROM apprentice_snapshot GROUP BY fiscal_year)
SELECT fiscal_year, n, CAST(ROW_NUMBER() OVER (ORDER BY fiscal_year ASC NULLS LAST) AS INTEGER) AS position
FROM counts
