-- Share of export rows that do not repeat an earlier row.
WITH c AS (
  SELECT (SELECT count(*) FROM respondents) AS n,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM respondents)) AS d
)
SELECT round_even(100.0 * d / n, 2) AS uniqueness, 100.0 * d / n AS uniqueness_raw FROM c
