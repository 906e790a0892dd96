-- Share of non-missing cells of the export table (null, or NaN in floating columns, is missing).
WITH m AS (
  SELECT count(*) * 20 AS cells,
    count_if(row_id IS NULL) + count_if(batch_no IS NULL) + count_if(submitted_at IS NULL)
    + count_if(account_code IS NULL) + count_if(age IS NULL OR isnan(age))
    + count_if(income IS NULL OR isnan(income)) + count_if(education_years IS NULL) + count_if(city IS NULL)
    + count_if(satisfaction_score IS NULL) + count_if(purchase_amount IS NULL OR isnan(purchase_amount))
    + count_if(segment IS NULL) + count_if(signup_day IS NULL) + count_if(last_visit IS NULL)
    + count_if(zip_text IS NULL) + count_if(household_size IS NULL) + count_if(opted_in IS NULL)
    + count_if(is_member IS NULL) + count_if(region_code IS NULL)
    + count_if(legacy_score IS NULL OR isnan(legacy_score)) + count_if(comment IS NULL) AS missing
  FROM respondents
)
SELECT round_even(100.0 * (cells - missing) / cells, 2) AS completeness,
       100.0 * (cells - missing) / cells AS completeness_raw
FROM m
