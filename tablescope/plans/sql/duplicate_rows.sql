-- Rows, distinct rows, duplicates and duplicate share of the export table.
SELECT
  n_rows,
  n_distinct,
  n_rows - n_distinct AS duplicates,
  CASE WHEN n_rows = 0 THEN NULL ELSE 100.0 * (n_rows - n_distinct) / n_rows END AS duplicate_pct
FROM (
  SELECT (SELECT count(*) FROM respondents) AS n_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM respondents)) AS n_distinct
)
