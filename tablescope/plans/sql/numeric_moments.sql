-- Sample variance, bias-corrected skewness and excess kurtosis, median, range, IQR and cv of every numeric column of the export table.
WITH wide AS (
  SELECT row_id::DOUBLE AS row_id, batch_no::DOUBLE AS batch_no,
         CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
         CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
         education_years::DOUBLE AS education_years, satisfaction_score::DOUBLE AS satisfaction_score,
         CASE WHEN isnan(purchase_amount) THEN NULL ELSE purchase_amount END AS purchase_amount,
         is_member::DOUBLE AS is_member, region_code::DOUBLE AS region_code,
         CASE WHEN isnan(legacy_score) THEN NULL ELSE legacy_score END AS legacy_score
  FROM respondents
),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (v FOR column_name IN (row_id, batch_no, age, income,
         education_years, satisfaction_score, purchase_amount, is_member, region_code, legacy_score))),
s AS (
  SELECT column_name, count(v) AS n, var_samp(v) AS variance, skewness(v) AS skew, kurtosis(v) AS kurt,
         min(v) AS lo, max(v) AS hi, avg(v) AS mean, stddev_samp(v) AS std,
         quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75
  FROM long GROUP BY column_name
)
SELECT column_name, n,
       CASE WHEN lo = hi AND n >= 2 THEN 0.0 ELSE variance END AS variance,
       CASE WHEN n < 3 THEN NULL WHEN lo = hi THEN 0.0 ELSE skew END AS skewness,
       CASE WHEN n < 4 THEN NULL WHEN lo = hi THEN 0.0 ELSE kurt END AS kurtosis,
       median, hi - lo AS value_range, q75 - q25 AS iqr,
       CASE WHEN mean = 0 THEN 0.0 WHEN lo = hi AND n >= 2 THEN 0.0 ELSE std / mean END AS cv
FROM s
