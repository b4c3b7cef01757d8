-- The snapshot with its region label, status label and calendar year of the fiscal-year date.
SELECT apprentice_number, program_number, occupation, industry, naics_code, exit_date, start_date, state, region, sex, race, age, apprentice_status_code, new_apprentice, fiscal_year, total_apprentice_number, source_file,
       CASE region WHEN '1' THEN 'Region 1 - Boston' WHEN '2' THEN 'Region 2 - Philadelphia' WHEN '3' THEN 'Region 3 - Atlanta' WHEN '4' THEN 'Region 4 - Dallas' WHEN '5' THEN 'Region 5 - Chicago' WHEN '6' THEN 'Region 6 - San Francisco' WHEN '8' THEN 'National Programs' ELSE region END AS region_label,
       CASE apprentice_status_code WHEN 'CA' THEN 'Cancelled' WHEN 'RE' THEN 'Registered' WHEN 'CO' THEN 'Completed' ELSE apprentice_status_code END AS apprentice_status,
       CAST(year(fiscal_year) AS INTEGER) AS year
FROM apprentice_snapshot
