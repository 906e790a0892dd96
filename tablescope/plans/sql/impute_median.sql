-- Median fill value and number of gaps of every numeric feature column of passengers (target excluded).
WITH wide AS (
  SELECT passenger_id::DOUBLE AS passenger_id, pclass::DOUBLE AS pclass,
         CASE WHEN isnan(age) THEN NULL ELSE age END AS age, sib_sp::DOUBLE AS sib_sp, parch::DOUBLE AS parch,
         CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare
  FROM passengers
),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (v FOR column_name IN (passenger_id, pclass, age, sib_sp, parch, fare)))
SELECT column_name, quantile_cont(v, 0.5) AS median, count(*) - count(v) AS n_filled
FROM long GROUP BY column_name HAVING count(v) > 0
