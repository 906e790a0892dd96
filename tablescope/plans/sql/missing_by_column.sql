-- Missing cells (null, or NaN in floating columns) per column of the export table.
WITH flags AS (
  SELECT
    count(*) AS n,
    count_if(row_id IS NULL) AS row_id, count_if(batch_no IS NULL) AS batch_no,
    count_if(submitted_at IS NULL) AS submitted_at, count_if(account_code IS NULL) AS account_code,
    count_if(age IS NULL OR isnan(age)) AS age, count_if(income IS NULL OR isnan(income)) AS income,
    count_if(education_years IS NULL) AS education_years, count_if(city IS NULL) AS city,
    count_if(satisfaction_score IS NULL) AS satisfaction_score,
    count_if(purchase_amount IS NULL OR isnan(purchase_amount)) AS purchase_amount,
    count_if(segment IS NULL) AS segment, count_if(signup_day IS NULL) AS signup_day,
    count_if(last_visit IS NULL) AS last_visit, count_if(zip_text IS NULL) AS zip_text,
    count_if(household_size IS NULL) AS household_size, count_if(opted_in IS NULL) AS opted_in,
    count_if(is_member IS NULL) AS is_member, count_if(region_code IS NULL) AS region_code,
    count_if(legacy_score IS NULL OR isnan(legacy_score)) AS legacy_score, count_if(comment IS NULL) AS comment
  FROM respondents
)
SELECT column_name, missing, 100.0 * missing / n AS missing_pct
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE missing)
