-- First five non-null values of every text column of the export table, in batch and row order.
WITH long AS (
  SELECT batch_no, row_id, column_name, value
  FROM respondents UNPIVOT (value FOR column_name IN (account_code, city, segment, signup_day, last_visit,
       zip_text, household_size, comment))
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY batch_no, row_id) AS position FROM long)
SELECT column_name, position::INTEGER AS position, value FROM ranked WHERE position <= 5
