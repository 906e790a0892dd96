-- Per-class and weighted precision, recall and F1 of predicting survival from sex.
WITH p AS (
  SELECT survived::VARCHAR AS l, (CASE WHEN lower(trim(sex)) = 'female' THEN 1 ELSE 0 END)::VARCHAR AS p
  FROM passengers
),
classes AS (SELECT DISTINCT l AS class FROM p),
per AS (
  SELECT class,
         coalesce(count_if(l = class AND p = class) / nullif(count_if(p = class), 0), 0.0) AS precision,
         coalesce(count_if(l = class AND p = class) / nullif(count_if(l = class), 0), 0.0) AS recall,
         count_if(l = class) AS support
  FROM classes, p GROUP BY class
),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM per),
acc AS (SELECT avg(CASE WHEN l = p THEN 1.0 ELSE 0.0 END) AS accuracy FROM p)
SELECT class, precision, recall, f1, support, accuracy FROM f, acc
UNION ALL
SELECT 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support), max(accuracy) FROM f, acc
