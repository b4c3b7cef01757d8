-- Row count per stored region value, with its label; unmapped values are kept as text.
SELECT region, CASE region WHEN '1' THEN 'Region 1 - Boston' WHEN '2' THEN 'Region 2 - Philadelphia' WHEN '3' THEN 'Region 3 - Atlanta' WHEN '4' THEN 'Region 4 - Dallas' WHEN '5' THEN 'Region 5 - Chicago' WHEN '6' THEN 'Region 6 - San Francisco' WHEN '8' THEN 'National Programs' ELSE region END AS region_label, COUNT(*) AS n
FROM apprentice_snapshot
GROUP BY region
