-- Row counts for every setting of the state, occupation and year filters (set or absent).
WITH rows_ AS (
  SELECT state, occupation, CAST(year(fiscal_year) AS INTEGER) AS year FROM apprentice_snapshot
), cube_ AS (
  SELECT state, occupation, year, COUNT(*) AS n,
         GROUPING(state) = 0 AS by_state, GROUPING(occupation) = 0 AS by_occupation,
         GROUPING(year) = 0 AS by_year
  FROM rows_
  GROUP BY CUBE (state, occupation, year)
)
SELECT state, occupation, year, by_state, by_occupation, by_year, n
FROM cube_
WHERE (NOT by_state OR state IS NOT NULL) AND (NOT by_occupation OR occupation IS NOT NULL)
  AND (NOT by_year OR year IS NOT NULL)
