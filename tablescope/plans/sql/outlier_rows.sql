-- Every export cell outside its numeric column's 1.5-IQR bounds, with the row's id and batch.
WITH wide AS (
  SELECT row_id AS rid, batch_no AS bno, row_id::DOUBLE AS row_id, batch_no::DOUBLE AS batch_no,
         CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
         CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
         education_years::DOUBLE AS education_years, satisfaction_score::DOUBLE AS satisfaction_score,
         CASE WHEN isnan(purchase_amount) THEN NULL ELSE purchase_amount END AS purchase_amount,
         is_member::DOUBLE AS is_member, region_code::DOUBLE AS region_code,
         CASE WHEN isnan(legacy_score) THEN NULL ELSE legacy_score END AS legacy_score
  FROM respondents
),
long AS (SELECT * FROM wide UNPIVOT (v FOR column_name IN (row_id, batch_no, age, income, education_years,
         satisfaction_score, purchase_amount, is_member, region_code, legacy_score))),
q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
      FROM long GROUP BY column_name HAVING count(v) >= 3)
SELECT l.rid AS row_id, l.bno AS batch_no, l.column_name, l.v AS value
FROM long l JOIN q USING (column_name)
WHERE l.v < q.q1 - 1.5 * (q.q3 - q.q1) OR l.v > q.q3 + 1.5 * (q.q3 - q.q1)
