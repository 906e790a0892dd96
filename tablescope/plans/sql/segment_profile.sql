-- Count, mean, std, min, median and max of age, income and purchase amount per account.
WITH wide AS (
  SELECT account_code,
         CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
         CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
         CASE WHEN isnan(purchase_amount) THEN NULL ELSE purchase_amount END AS purchase_amount
  FROM respondents
),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (v FOR column_name IN (age, income, purchase_amount)))
SELECT account_code, column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.5) AS median, max(v) AS max
FROM long GROUP BY account_code, column_name
