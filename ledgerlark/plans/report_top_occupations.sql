-- Unfiltered top ten occupations by row count, keeping ties at the cut.
WITH counts AS (SELECT occupation, COUNT(*) AS n FROM apprentice_snapshot GROUP BY occupation),
ranked AS (SELECT occupation, n, RANK() OVER (ORDER BY n DESC) AS r FROM counts)
SELECT occupation, n FROM ranked WHERE r <= 10
