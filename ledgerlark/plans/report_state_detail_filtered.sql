-- Row count per calendar year and state, numbered by state then year, with state, occupation and
-- year all set to the busiest non-NULL combination of the three (ties: smallest state, occupation, year).
WITH pick AS (
  SELECT state, occupation, CAST(year(fiscal_year) AS INTEGER) AS year
  FROM apprentice_snapshot
  WHERE state IS NOT NULL AND occupation IS NOT NULL AND fiscal_year IS NOT NULL
  GROUP BY 1, 2, 3
  ORDER BY COUNT(*) DESC, state, occupation, year
  LIMIT 1
),
filtered AS (
  SELECT s.* FROM apprentice_snapshot s JOIN pick p
    ON s.state = p.state AND s.occupation = p.occupation AND year(s.fiscal_year) = p.year
),
counts AS (
  SELECT CAST(year(fiscal_year) AS INTEGER) AS fiscal_year, state, COUNT(*) AS n
  FROM filtered
  GROUP BY 1, 2
)
SELECT fiscal_year, state, n,
       CAST(ROW_NUMBER() OVER (ORDER BY state ASC NULLS LAST, fiscal_year ASC NULLS LAST) AS INTEGER) AS position
FROM counts
