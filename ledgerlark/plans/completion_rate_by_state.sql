-- Per stored state: records, records per labelled outcome, and the completion rate among records
-- that ended, completed / (completed + cancelled), NULL when none ended.
WITH labelled AS (
  SELECT state, CASE apprentice_status_code WHEN 'CA' THEN 'Cancelled' WHEN 'RE' THEN 'Registered' WHEN 'CO' THEN 'Completed' ELSE apprentice_status_code END AS apprentice_status
  FROM apprentice_snapshot
),
counts AS (
  SELECT state, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE apprentice_status = 'Completed') AS completed,
         COUNT(*) FILTER (WHERE apprentice_status = 'Cancelled') AS cancelled,
         COUNT(*) FILTER (WHERE apprentice_status = 'Registered') AS registered
  FROM labelled
  GROUP BY state
)
SELECT state, n, completed, cancelled, registered,
       CASE WHEN completed + cancelled > 0 THEN CAST(completed AS DOUBLE) / CAST(completed + cancelled AS DOUBLE) END AS completion_rate
FROM counts
