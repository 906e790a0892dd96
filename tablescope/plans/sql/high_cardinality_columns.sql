-- Text columns of the export table with more than 100 distinct values.
WITH long AS (
  SELECT column_name, value
  FROM respondents UNPIVOT (value FOR column_name IN (account_code, city, segment, signup_day, last_visit,
       zip_text, household_size, comment))
)
SELECT column_name, count(DISTINCT value) AS n_unique FROM long GROUP BY column_name HAVING count(DISTINCT value) > 100
