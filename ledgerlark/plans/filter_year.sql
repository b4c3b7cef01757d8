-- The rows of the latest calendar year of the fiscal-year date.
SELECT apprentice_number, program_number, occupation, industry, naics_code, exit_date, start_date, state, region, sex, race, age, apprentice_status_code, new_apprentice, fiscal_year, total_apprentice_number, source_file FROM apprentice_snapshot
WHERE year(fiscal_year) = (SELECT max(year(fiscal_year)) FROM apprentice_snapshot)
