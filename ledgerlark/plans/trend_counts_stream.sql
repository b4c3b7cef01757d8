-- Row count per fiscal-year date over the whole snapshot.
SELECT fiscal_year, COUNT(*) AS n FROM apprentice_snapshot GROUP BY fiscal_year
