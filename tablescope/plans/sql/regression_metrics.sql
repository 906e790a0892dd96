-- R squared, MSE and RMSE of predicting home price as 150 x area.
WITH rows AS (
  SELECT price AS y, area_sqft * 150.0 AS p FROM homes WHERE price IS NOT NULL AND NOT isnan(price)
)
SELECT count(*) AS n,
       CASE WHEN min(y) = max(y) THEN NULL ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2,
       sqrt(avg((y - p) * (y - p))) AS rmse,
       avg((y - p) * (y - p)) AS mse
FROM rows
