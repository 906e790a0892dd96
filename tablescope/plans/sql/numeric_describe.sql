-- count, mean, sample std, min, interpolated quartiles and max of every numeric column of the export table.
WITH wide AS (
  SELECT
    row_id::DOUBLE AS row_id, batch_no::DOUBLE AS batch_no,
    CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
    CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
    education_years::DOUBLE AS education_years, satisfaction_score::DOUBLE AS satisfaction_score,
    CASE WHEN isnan(purchase_amount) THEN NULL ELSE purchase_amount END AS purchase_amount,
    is_member::DOUBLE AS is_member, region_code::DOUBLE AS region_code,
    CASE WHEN isnan(legacy_score) THEN NULL ELSE legacy_score END AS legacy_score
  FROM respondents
),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (v FOR column_name IN (row_id, batch_no, age, income, education_years, satisfaction_score, purchase_amount, is_member, region_code, legacy_score)))
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM long GROUP BY column_name
