-- Rows per stored occupation.
SELECT occupation, COUNT(*) AS n FROM apprentice_snapshot GROUP BY occupation
