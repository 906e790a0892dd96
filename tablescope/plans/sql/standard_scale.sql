-- Mean and population-std scale of every numeric feature of homes (price excluded) on complete rows,
-- with the scaled columns' mean and population standard deviation.
WITH rows AS (
  SELECT home_id::DOUBLE AS home_id, area_sqft, bedrooms::DOUBLE AS bedrooms, bathrooms,
         year_built::DOUBLE AS year_built, lot_size
  FROM homes
  WHERE home_id IS NOT NULL AND area_sqft IS NOT NULL AND NOT isnan(area_sqft) AND bedrooms IS NOT NULL
    AND bathrooms IS NOT NULL AND NOT isnan(bathrooms) AND year_built IS NOT NULL
    AND lot_size IS NOT NULL AND NOT isnan(lot_size)
),
long AS (SELECT * FROM rows UNPIVOT (v FOR column_name IN (home_id, area_sqft, bedrooms, bathrooms, year_built, lot_size))),
s AS (SELECT column_name, avg(v) AS mean,
             CASE WHEN min(v) = max(v) THEN 1.0 ELSE stddev_pop(v) END AS scale FROM long GROUP BY column_name)
SELECT column_name, mean, scale, avg((v - mean) / scale) AS scaled_mean, stddev_pop((v - mean) / scale) AS scaled_sd
FROM long JOIN s USING (column_name) GROUP BY column_name, mean, scale
