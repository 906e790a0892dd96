-- Columns of the export table holding exactly one distinct non-null value, with that value as text.
WITH t AS (
  SELECT row_id::VARCHAR AS row_id, batch_no::VARCHAR AS batch_no, submitted_at::VARCHAR AS submitted_at,
         account_code, (CASE WHEN isnan(age) THEN NULL ELSE age + 0.0 END)::VARCHAR AS age,
         (CASE WHEN isnan(income) THEN NULL ELSE income + 0.0 END)::VARCHAR AS income,
         education_years::VARCHAR AS education_years, city, satisfaction_score::VARCHAR AS satisfaction_score,
         (CASE WHEN isnan(purchase_amount) THEN NULL ELSE purchase_amount + 0.0 END)::VARCHAR AS purchase_amount,
         segment, signup_day, last_visit, zip_text, household_size,
         CASE WHEN opted_in IS NULL THEN NULL WHEN opted_in THEN 'true' ELSE 'false' END AS opted_in,
         is_member::VARCHAR AS is_member, region_code::VARCHAR AS region_code,
         (CASE WHEN isnan(legacy_score) THEN NULL ELSE legacy_score + 0.0 END)::VARCHAR AS legacy_score, comment
  FROM respondents
),
long AS (SELECT * FROM t UNPIVOT (value FOR column_name IN (row_id, batch_no, submitted_at, account_code, age,
         income, education_years, city, satisfaction_score, purchase_amount, segment, signup_day, last_visit,
         zip_text, household_size, opted_in, is_member, region_code, legacy_score, comment)))
SELECT column_name, min(value) AS value FROM long GROUP BY column_name HAVING count(DISTINCT value) = 1
