-- Each fiscal-year date with its calendar year and row count.
SELECT fiscal_year, CAST(year(fiscal_year) AS INTEGER) AS year, COUNT(*) AS n FROM apprentice_snapshot GROUP BY fiscal_year
