-- Distinct count and most and least frequent values of every text or boolean column of the export table.
WITH wide AS (
  SELECT account_code, city, segment, signup_day, last_visit, zip_text, household_size,
         CASE WHEN opted_in IS NULL THEN NULL WHEN opted_in THEN 'true' ELSE 'false' END AS opted_in, comment
  FROM respondents
),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR column_name IN (account_code, city, segment,
         signup_day, last_visit, zip_text, household_size, opted_in, comment))),
cols AS (SELECT DISTINCT column_name FROM long),
counts AS (SELECT column_name, value, count(*) AS k FROM long WHERE value IS NOT NULL GROUP BY column_name, value),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY k DESC, value COLLATE "C" ASC) AS first_rank,
            row_number() OVER (PARTITION BY column_name ORDER BY k ASC, value COLLATE "C" DESC) AS last_rank,
            count(*) OVER (PARTITION BY column_name) AS n_unique
  FROM counts
)
SELECT cols.column_name, coalesce(max(n_unique), 0) AS n_unique,
       max(CASE WHEN first_rank = 1 THEN value END) AS most_frequent,
       max(CASE WHEN first_rank = 1 THEN k END) AS most_frequent_count,
       max(CASE WHEN last_rank = 1 THEN value END) AS least_frequent,
       max(CASE WHEN last_rank = 1 THEN k END) AS least_frequent_count
FROM cols LEFT JOIN ranked USING (column_name)
GROUP BY cols.column_name
