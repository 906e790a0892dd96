-- Five data-quality scores of the export table, their weighted overall score and a letter grade.
WITH base AS (
  SELECT count(*) AS n,
    count_if(row_id IS NULL) + count_if(batch_no IS NULL) + count_if(submitted_at IS NULL)
    + count_if(account_code IS NULL) + count_if(age IS NULL OR isnan(age))
    + count_if(income IS NULL OR isnan(income)) + count_if(education_years IS NULL) + count_if(city IS NULL)
    + count_if(satisfaction_score IS NULL) + count_if(purchase_amount IS NULL OR isnan(purchase_amount))
    + count_if(segment IS NULL) + count_if(signup_day IS NULL) + count_if(last_visit IS NULL)
    + count_if(zip_text IS NULL) + count_if(household_size IS NULL) + count_if(opted_in IS NULL)
    + count_if(is_member IS NULL) + count_if(region_code IS NULL)
    + count_if(legacy_score IS NULL OR isnan(legacy_score)) + count_if(comment IS NULL) AS missing,
    min(CASE WHEN isnan(age) THEN NULL ELSE age END) AS age_min,
    max(CASE WHEN isnan(age) THEN NULL ELSE age END) AS age_max,
    min(CASE WHEN isnan(purchase_amount) THEN NULL ELSE purchase_amount END) AS amount_min
  FROM respondents
),
dups AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM respondents)),
texts AS (
  SELECT column_name, value FROM respondents UNPIVOT (value FOR column_name IN (account_code, city, segment,
         signup_day, last_visit, zip_text, household_size, comment))
),
collisions AS (
  SELECT count(DISTINCT column_name) AS k FROM (
    SELECT column_name, lower(value) AS low, count(DISTINCT value) AS v FROM texts GROUP BY column_name, lower(value)
  ) WHERE v > 1
),
nums AS (
  SELECT * FROM (
    SELECT row_id::DOUBLE AS row_id, batch_no::DOUBLE AS batch_no,
           CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
           CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
           education_years::DOUBLE AS education_years, satisfaction_score::DOUBLE AS satisfaction_score,
           CASE WHEN isnan(purchase_amount) THEN NULL ELSE purchase_amount END AS purchase_amount,
           is_member::DOUBLE AS is_member, region_code::DOUBLE AS region_code,
           CASE WHEN isnan(legacy_score) THEN NULL ELSE legacy_score END AS legacy_score
    FROM respondents
  ) UNPIVOT (v FOR column_name IN (row_id, batch_no, age, income, education_years, satisfaction_score,
             purchase_amount, is_member, region_code, legacy_score))
),
skewed AS (
  SELECT count(*) AS k FROM (
    SELECT column_name FROM nums GROUP BY column_name
    HAVING count(v) >= 3 AND min(v) < max(v) AND skewness(v) > 10
  )
),
parts AS (
  SELECT
    CASE WHEN n = 0 THEN NULL ELSE 100.0 * (n * 20 - missing) / (n * 20) END AS completeness,
    CASE WHEN n = 0 THEN NULL ELSE 100.0 * d / n END AS uniqueness,
    greatest(0.0, 100.0 - CASE WHEN age_min < 0 THEN 5 ELSE 0 END - CASE WHEN age_max > 150 THEN 10 ELSE 0 END
             - CASE WHEN amount_min < 0 THEN 5 ELSE 0 END) AS consistency,
    greatest(0.0, 100.0 - 5 * collisions.k) AS validity,
    greatest(0.0, 85.0 - CASE WHEN missing > 0 THEN 5 ELSE 0 END - 2 * skewed.k) AS accuracy
  FROM base, dups, collisions, skewed
),
scored AS (
  SELECT *, 0.30 * completeness + 0.20 * uniqueness + 0.25 * consistency + 0.15 * validity + 0.10 * accuracy AS overall
  FROM parts
)
SELECT round_even(completeness, 2) AS completeness, round_even(uniqueness, 2) AS uniqueness,
       round_even(consistency, 2) AS consistency, round_even(validity, 2) AS validity,
       round_even(accuracy, 2) AS accuracy, round_even(overall, 2) AS overall,
       CASE WHEN overall IS NULL THEN NULL WHEN overall >= 90 THEN 'A' WHEN overall >= 80 THEN 'B'
            WHEN overall >= 70 THEN 'C' WHEN overall >= 60 THEN 'D' ELSE 'F' END AS grade
FROM scored
