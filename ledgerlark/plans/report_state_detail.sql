-- Unfiltered row count per calendar year and state, numbered by state then year, NULLs last.
WITH counts AS (
  SELECT CAST(year(fiscal_year) AS INTEGER) AS fiscal_year, state, COUNT(*) AS n
  FROM apprentice_snapshot
  GROUP BY 1, 2
)
SELECT fiscal_year, state, n,
       CAST(ROW_NUMBER() OVER (ORDER BY state ASC NULLS LAST, fiscal_year ASC NULLS LAST) AS INTEGER) AS position
FROM counts
