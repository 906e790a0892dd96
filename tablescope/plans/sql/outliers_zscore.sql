-- Values more than three population standard deviations from the mean, per numeric column of the export table.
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
s AS (SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_pop(v) AS sd, min(v) = max(v) AS constant
      FROM long GROUP BY column_name HAVING count(v) >= 3)
SELECT s.column_name, s.mean, CASE WHEN s.constant THEN 0.0 ELSE s.sd END AS sd,
       count_if(NOT s.constant AND abs((l.v - s.mean) / s.sd) > 3) AS count,
       100.0 * count_if(NOT s.constant AND abs((l.v - s.mean) / s.sd) > 3) / s.n AS pct
FROM s JOIN long l USING (column_name)
GROUP BY s.column_name, s.mean, s.sd, s.constant, s.n
