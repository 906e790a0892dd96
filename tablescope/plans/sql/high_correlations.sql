-- Top twenty column pairs of homes whose rounded absolute correlation exceeds 0.7.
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
pos AS (SELECT * FROM (VALUES ('home_id', 0), ('price', 1), ('area_sqft', 2), ('bedrooms', 3), ('bathrooms', 4),
        ('year_built', 5), ('lot_size', 6)) AS t(c, p)),
long AS (SELECT * FROM wide UNPIVOT (v FOR c IN (home_id, price, area_sqft, bedrooms, bathrooms, year_built, lot_size))),
pairs AS (
  SELECT a.c AS feature1, b.c AS feature2, a.v AS x, b.v AS y
  FROM long a JOIN long b USING (rid) JOIN pos pa ON pa.c = a.c JOIN pos pb ON pb.c = b.c WHERE pa.p < pb.p
),
r AS (
  SELECT feature1, feature2,
         round_even(CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
              ELSE greatest(-1.0, least(1.0, covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)))) END, 3) AS correlation
  FROM pairs GROUP BY feature1, feature2
),
ranked AS (
  SELECT r.*, pa.p AS p1, pb.p AS p2 FROM r JOIN pos pa ON pa.c = feature1 JOIN pos pb ON pb.c = feature2
  WHERE correlation IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY abs(correlation) DESC, p1, p2))::INTEGER AS rank, feature1, feature2, correlation,
       CASE WHEN abs(correlation) >= 0.7 THEN 'Strong' WHEN abs(correlation) >= 0.5 THEN 'Moderate'
            WHEN abs(correlation) >= 0.3 THEN 'Weak' ELSE 'Very Weak' END AS strength
FROM ranked WHERE abs(correlation) > 0.7
ORDER BY rank LIMIT 20
