-- Most frequent value of every numeric column of the export table; the smallest wins a tie.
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
counts AS (SELECT column_name, v, count(v) AS k FROM long GROUP BY column_name, v),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY k DESC, v ASC) AS r FROM counts WHERE v IS NOT NULL),
cols AS (SELECT DISTINCT column_name FROM long)
SELECT cols.column_name, ranked.v AS mode, coalesce(ranked.k, 0) AS mode_count
FROM cols LEFT JOIN ranked ON cols.column_name = ranked.column_name AND ranked.r = 1
