-- The snapshot with every column as text.
SELECT CAST(apprentice_number AS VARCHAR) AS apprentice_number, CAST(program_number AS VARCHAR) AS program_number,
       CAST(occupation AS VARCHAR) AS occupation, CAST(industry AS VARCHAR) AS industry,
       CAST(naics_code AS VARCHAR) AS naics_code, CAST(exit_date AS VARCHAR) AS exit_date,
       CAST(start_date AS VARCHAR) AS start_date, CAST(state AS VARCHAR) AS state, CAST(region AS VARCHAR) AS region,
       CAST(sex AS VARCHAR) AS sex, CAST(race AS VARCHAR) AS race, CAST(age AS VARCHAR) AS age,
       CAST(apprentice_status_code AS VARCHAR) AS apprentice_status_code, CAST(new_apprentice AS VARCHAR) AS new_apprentice,
       CAST(fiscal_year AS VARCHAR) AS fiscal_year, CAST(total_apprentice_number AS VARCHAR) AS total_apprentice_number,
       CAST(source_file AS VARCHAR) AS source_file
FROM apprentice_snapshot
