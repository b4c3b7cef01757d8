-- The first six snapshot rows ordered by every column ascending, NULLs last.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY apprentice_number ASC NULLS LAST, program_number ASC NULLS LAST, occupation ASC NULLS LAST, industry ASC NULLS LAST, naics_code ASC NULLS LAST, exit_date ASC NULLS LAST, start_date ASC NULLS LAST, state ASC NULLS LAST, region ASC NULLS LAST, sex ASC NULLS LAST, race ASC NULLS LAST, age ASC NULLS LAST, apprentice_status_code ASC NULLS LAST, new_apprentice ASC NULLS LAST, fiscal_year ASC NULLS LAST, total_apprentice_number ASC NULLS LAST, source_file ASC NULLS LAST) AS INTEGER) AS position, apprentice_number, program_number, occupation, industry, naics_code, exit_date, start_date, state, region, sex, race, age, apprentice_status_code, new_apprentice, fiscal_year, total_apprentice_number, source_file
FROM apprentice_snapshot
ORDER BY apprentice_number ASC NULLS LAST, program_number ASC NULLS LAST, occupation ASC NULLS LAST, industry ASC NULLS LAST, naics_code ASC NULLS LAST, exit_date ASC NULLS LAST, start_date ASC NULLS LAST, state ASC NULLS LAST, region ASC NULLS LAST, sex ASC NULLS LAST, race ASC NULLS LAST, age ASC NULLS LAST, apprentice_status_code ASC NULLS LAST, new_apprentice ASC NULLS LAST, fiscal_year ASC NULLS LAST, total_apprentice_number ASC NULLS LAST, source_file ASC NULLS LAST
LIMIT 6
