-- Ten most frequent values of every text or boolean column of the export table.
WITH wide AS (
  SELECT account_code, city, segment, signup_day, last_visit, zip_text, household_size,
         CASE WHEN opted_in IS NULL THEN NULL WHEN opted_in THEN 'true' ELSE 'false' END AS opted_in, comment
  FROM respondents
),
long AS (UNPIVOT wide ON COLUMNS(*) INTO NAME column_name VALUE value),
counts AS (SELECT column_name, value, count(*) AS count FROM long GROUP BY column_name, value),
ranked AS (
  SELECT column_name, value, count,
         row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE "C" ASC) AS rank
  FROM counts
)
SELECT column_name, rank::INTEGER AS rank, value, count FROM ranked WHERE rank <= 10
