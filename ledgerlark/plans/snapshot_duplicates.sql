-- Snapshot rows occurring more than once (NULL equals NULL), with their number of copies.
SELECT apprentice_number, program_number, occupation, industry, naics_code, exit_date, start_date, state, region, sex, race, age, apprentice_status_code, new_apprentice, fiscal_year, total_apprentice_number, source_file, COUNT(*) AS copies
FROM apprentice_snapshot
GROUP BY ALL
HAVING COUNT(*) > 1
