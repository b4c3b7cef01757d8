-- Total apprentices and rows per stored region code and calendar year of fiscal_year.
SELECT region, CAST(year(fiscal_year) AS INTEGER) AS year,
       CAST(COALESCE(SUM(total_apprentice_number), 0) AS BIGINT) AS total, COUNT(*) AS n
FROM apprentice_snapshot
GROUP BY 1, 2
