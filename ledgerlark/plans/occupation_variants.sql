-- Occupation normal forms stored in two or more spellings differing in case or white space.
WITH spellings AS (
  SELECT occupation, COUNT(*) AS n FROM apprentice_snapshot WHERE occupation IS NOT NULL GROUP BY occupation
), forms AS (
  SELECT lower(regexp_replace(regexp_replace(occupation, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                              '[ \t\n\x0B\f\r]+', ' ', 'g')) AS normal_form,
         occupation, n
  FROM spellings
)
SELECT normal_form, list_sort(list(occupation)) AS variants, CAST(SUM(n) AS BIGINT) AS n_rows
FROM forms
GROUP BY normal_form
HAVING COUNT(*) >= 2
