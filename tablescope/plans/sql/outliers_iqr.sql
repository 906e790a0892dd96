-- Values beyond 1.5 interquartile ranges outside the quartiles, per numeric column of the export table.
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
q AS (SELECT column_name, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
      FROM long GROUP BY column_name HAVING count(v) >= 3),
b AS (SELECT column_name, n, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT b.column_name, b.lower, b.upper, count_if(l.v < b.lower OR l.v > b.upper) AS count,
       100.0 * count_if(l.v < b.lower OR l.v > b.upper) / b.n AS pct
FROM b JOIN long l USING (column_name)
GROUP BY b.column_name, b.lower, b.upper, b.n
