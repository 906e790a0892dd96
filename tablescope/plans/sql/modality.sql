-- Unimodal, bimodal or multimodal label of every numeric column of the export table from its three largest value counts.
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
counts AS (SELECT column_name, v, count(*) AS k FROM long GROUP BY column_name, v),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY k DESC, v) AS r FROM counts),
top AS (
  SELECT column_name, sum(k) FILTER (WHERE true) AS n_top,
         coalesce(max(k) FILTER (WHERE r = 1), 0) AS k1, coalesce(max(k) FILTER (WHERE r = 2), 0) AS k2,
         coalesce(max(k) FILTER (WHERE r = 3), 0) AS k3
  FROM ranked GROUP BY column_name
),
n AS (SELECT column_name, count(*) AS n FROM long GROUP BY column_name)
SELECT column_name, k1, k2, k3,
       CASE WHEN k2 > 0.8 * k1 THEN 'Bimodal' WHEN k3 > 0.6 * k1 THEN 'Multimodal' ELSE 'Unimodal' END AS modality
FROM top JOIN n USING (column_name) WHERE n >= 3
