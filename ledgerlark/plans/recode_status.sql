-- Row count per recoded apprentice status; unmapped codes are kept, NULL stays NULL.
SELECT CASE apprentice_status_code WHEN 'CA' THEN 'Cancelled' WHEN 'RE' THEN 'Registered' WHEN 'CO' THEN 'Completed' ELSE apprentice_status_code END AS apprentice_status, COUNT(*) AS n
FROM apprentice_snapshot
GROUP BY 1
