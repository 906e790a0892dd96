-- Class indices of the churn and survival labels, sorted in their own type, with row counts.
SELECT 'subscribers' AS table_name, churn AS class_value,
       (dense_rank() OVER (ORDER BY churn COLLATE "C") - 1)::INTEGER AS class_index, count(*) AS count
FROM subscribers WHERE churn IS NOT NULL GROUP BY churn
UNION ALL
SELECT 'passengers', survived::VARCHAR, (dense_rank() OVER (ORDER BY survived) - 1)::INTEGER, count(*)
FROM passengers WHERE survived IS NOT NULL GROUP BY survived
