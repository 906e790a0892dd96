-- Most frequent value (ties: smallest) and number of gaps of every text feature column of passengers.
WITH long AS (SELECT * FROM passengers UNPIVOT INCLUDE NULLS (value FOR column_name IN (full_name, sex, ticket, cabin, embarked))),
counts AS (SELECT column_name, value, count(*) AS k FROM long WHERE value IS NOT NULL GROUP BY column_name, value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY k DESC, value COLLATE "C") AS r FROM counts),
gaps AS (SELECT column_name, count(*) - count(value) AS n_filled FROM long GROUP BY column_name)
SELECT column_name, value AS fill_value, k AS fill_count, n_filled FROM ranked JOIN gaps USING (column_name) WHERE r = 1
