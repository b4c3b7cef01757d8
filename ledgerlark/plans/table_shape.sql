-- Row and column count of the apprentice snapshot.
SELECT COUNT(*) AS n_rows, CAST(17 AS INTEGER) AS n_columns FROM apprentice_snapshot
