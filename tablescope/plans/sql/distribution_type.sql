-- Shape class of every numeric column of the export table with at least three values.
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
long AS (SELECT * FROM wide UNPIVOT (v FOR column_name IN (row_id, batch_no, age, income,
         education_years, satisfaction_score, purchase_amount, is_member, region_code, legacy_score))),
m AS (
  SELECT column_name, count(v) AS n,
         CASE WHEN count(v) < 3 THEN NULL WHEN min(v) = max(v) THEN 0.0 ELSE skewness(v) END AS skewness,
         CASE WHEN count(v) < 4 THEN NULL WHEN min(v) = max(v) THEN 0.0 ELSE kurtosis(v) END AS kurtosis
  FROM long GROUP BY column_name
)
SELECT column_name, skewness, kurtosis,
       CASE WHEN abs(skewness) < 0.5 AND abs(kurtosis) < 1 THEN 'Normal'
            WHEN skewness > 1 THEN 'Right Skewed'
            WHEN skewness < -1 THEN 'Left Skewed'
            WHEN kurtosis > 3 THEN 'Heavy-tailed'
            WHEN kurtosis < -1 THEN 'Light-tailed'
            ELSE 'Unknown' END AS distribution,
       coalesce(abs(kurtosis) > 3, false) AS has_heavy_tails
FROM m WHERE n >= 3
