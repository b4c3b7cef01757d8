-- Rows per calendar year of the fiscal-year date and state.
SELECT CAST(year(fiscal_year) AS INTEGER) AS year, state, COUNT(*) AS n FROM apprentice_snapshot GROUP BY 1, 2
