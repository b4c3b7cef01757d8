-- The rows of the state holding the most rows (ties: smallest state).
WITH top_state AS (
  SELECT state FROM apprentice_snapshot WHERE state IS NOT NULL
  GROUP BY state ORDER BY COUNT(*) DESC, state ASC LIMIT 1
)
SELECT apprentice_number, program_number, occupation, industry, naics_code, exit_date, start_date, state, region, sex, race, age, apprentice_status_code, new_apprentice, fiscal_year, total_apprentice_number, source_file FROM apprentice_snapshot WHERE state = (SELECT state FROM top_state)
