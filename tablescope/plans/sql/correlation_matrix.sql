-- Pearson correlation of every ordered pair of numeric columns of homes over pairwise-complete rows.
WITH wide AS (
  SELECT row_number() OVER () AS rid, home_id::DOUBLE AS home_id,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         CASE WHEN isnan(area_sqft) THEN NULL ELSE area_sqft END AS area_sqft,
         bedrooms::DOUBLE AS bedrooms,
         CASE WHEN isnan(bathrooms) THEN NULL ELSE bathrooms END AS bathrooms,
         year_built::DOUBLE AS year_built,
         CASE WHEN isnan(lot_size) THEN NULL ELSE lot_size END AS lot_size
  FROM homes
),
long AS (UNPIVOT wide ON COLUMNS(* EXCLUDE (rid)) INTO NAME c VALUE v),
pairs AS (
  SELECT a.c AS feature1, b.c AS feature2, a.v AS x, b.v AS y
  FROM long a JOIN long b USING (rid)
),
r AS (
  SELECT feature1, feature2,
         CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
              WHEN feature1 = feature2 THEN 1.0
              ELSE greatest(-1.0, least(1.0, covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)))) END AS r_raw
  FROM pairs GROUP BY feature1, feature2
)
SELECT feature1, feature2, round_even(r_raw, 3) AS correlation, r_raw FROM r
