-- Rows per fiscal-year date.
SELECT fiscal_year, COUNT(*) AS n FROM apprentice_snapshot GROUP BY fiscal_year
