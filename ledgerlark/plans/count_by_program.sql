-- Records, distinct apprentices and distinct states per program, numbered largest first.
WITH counts AS (
  SELECT program_number, COUNT(*) AS n_rows, COUNT(DISTINCT apprentice_number) AS n_apprentices,
         COUNT(DISTINCT state) AS n_states
  FROM apprentice_snapshot
  GROUP BY program_number
)
SELECT program_number, n_rows, n_apprentices, n_states,
       CAST(ROW_NUMBER() OVER (ORDER BY n_rows DESC, program_number ASC NULLS LAST) AS INTEGER) AS position
FROM counts
