-- Row count per stored occupation, numbered largest first, ties by occupation with NULL last.
WITH counts AS (SELECT occupation, COUNT(*) AS n FROM apprentice_snapshot GROUP BY occupation)
SELECT occupation, n,
       CAST(ROW_NUMBER() OVER (ORDER BY n DESC, occupation ASC NULLS LAST) AS INTEGER) AS position
FROM counts
