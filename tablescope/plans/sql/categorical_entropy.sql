-- Shannon entropy in bits of every text or boolean column of the export table.
WITH wide AS (
  SELECT account_code, city, segment, signup_day, last_visit, zip_text, household_size,
         CASE WHEN opted_in IS NULL THEN NULL WHEN opted_in THEN 'true' ELSE 'false' END AS opted_in, comment
  FROM respondents
),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR column_name IN (account_code, city, segment,
         signup_day, last_visit, zip_text, household_size, opted_in, comment))),
counts AS (SELECT column_name, value, count(value) AS k FROM long GROUP BY column_name, value),
tot AS (SELECT column_name, sum(k) AS n FROM counts GROUP BY column_name)
SELECT c.column_name,
       CASE WHEN t.n = 0 THEN NULL ELSE greatest(0.0, -sum(CASE WHEN c.k > 0 THEN (c.k / t.n) * log2(c.k / t.n) ELSE 0 END)) END AS entropy
FROM counts c JOIN tot t USING (column_name)
GROUP BY c.column_name, t.n
