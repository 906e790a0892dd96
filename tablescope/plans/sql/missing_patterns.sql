-- Rows with any gap, columns with any gap and complete rows of the export table.
WITH r AS (
  SELECT (row_id IS NULL OR batch_no IS NULL OR submitted_at IS NULL OR account_code IS NULL
          OR age IS NULL OR isnan(age) OR income IS NULL OR isnan(income) OR education_years IS NULL
          OR city IS NULL OR satisfaction_score IS NULL OR purchase_amount IS NULL OR isnan(purchase_amount)
          OR segment IS NULL OR signup_day IS NULL OR last_visit IS NULL OR zip_text IS NULL
          OR household_size IS NULL OR opted_in IS NULL OR is_member IS NULL OR region_code IS NULL
          OR legacy_score IS NULL OR isnan(legacy_score) OR comment IS NULL) AS gap,
         * FROM respondents
),
c AS (
  SELECT (count_if(row_id IS NULL) > 0)::INT + (count_if(batch_no IS NULL) > 0)::INT
       + (count_if(submitted_at IS NULL) > 0)::INT + (count_if(account_code IS NULL) > 0)::INT
       + (count_if(age IS NULL OR isnan(age)) > 0)::INT + (count_if(income IS NULL OR isnan(income)) > 0)::INT
       + (count_if(education_years IS NULL) > 0)::INT + (count_if(city IS NULL) > 0)::INT
       + (count_if(satisfaction_score IS NULL) > 0)::INT
       + (count_if(purchase_amount IS NULL OR isnan(purchase_amount)) > 0)::INT
       + (count_if(segment IS NULL) > 0)::INT + (count_if(signup_day IS NULL) > 0)::INT
       + (count_if(last_visit IS NULL) > 0)::INT + (count_if(zip_text IS NULL) > 0)::INT
       + (count_if(household_size IS NULL) > 0)::INT + (count_if(opted_in IS NULL) > 0)::INT
       + (count_if(is_member IS NULL) > 0)::INT + (count_if(region_code IS NULL) > 0)::INT
       + (count_if(legacy_score IS NULL OR isnan(legacy_score)) > 0)::INT + (count_if(comment IS NULL) > 0)::INT
       AS columns_with_missing
  FROM respondents
)
SELECT count_if(gap) AS rows_with_missing, (SELECT columns_with_missing FROM c) AS columns_with_missing,
       count(*) - count_if(gap) AS complete_rows
FROM r
