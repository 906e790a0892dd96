-- Logical size of every column of the export table in KB (fixed widths for every row, UTF-8 bytes of
-- present text), and of the whole table in KB and MB.
WITH s AS (
  SELECT count(*) AS n,
         sum(strlen(account_code)) AS account_code, sum(strlen(city)) AS city, sum(strlen(segment)) AS segment,
         sum(strlen(signup_day)) AS signup_day, sum(strlen(last_visit)) AS last_visit,
         sum(strlen(zip_text)) AS zip_text, sum(strlen(household_size)) AS household_size,
         sum(strlen(comment)) AS comment
  FROM respondents
),
cols AS (
  SELECT * FROM (VALUES
    (0, 'row_id', 8), (1, 'batch_no', 8), (2, 'submitted_at', 8), (3, 'account_code', NULL), (4, 'age', 8),
    (5, 'income', 8), (6, 'education_years', 8), (7, 'city', NULL), (8, 'satisfaction_score', 8),
    (9, 'purchase_amount', 8), (10, 'segment', NULL), (11, 'signup_day', NULL), (12, 'last_visit', NULL),
    (13, 'zip_text', NULL), (14, 'household_size', NULL), (15, 'opted_in', 1), (16, 'is_member', 4),
    (17, 'region_code', 4), (18, 'legacy_score', 8), (19, 'comment', NULL)
  ) AS t(position, column_name, width)
),
bytes AS (
  SELECT position, column_name,
         CASE WHEN width IS NOT NULL THEN width * n
              ELSE coalesce(CASE column_name WHEN 'account_code' THEN s.account_code WHEN 'city' THEN s.city
                   WHEN 'segment' THEN s.segment WHEN 'signup_day' THEN s.signup_day
                   WHEN 'last_visit' THEN s.last_visit WHEN 'zip_text' THEN s.zip_text
                   WHEN 'household_size' THEN s.household_size ELSE s.comment END, 0) END::DOUBLE AS b
  FROM cols, s
)
SELECT position::INTEGER AS position, column_name, b / 1024 AS size_kb, NULL::DOUBLE AS size_mb FROM bytes
UNION ALL
SELECT -1, NULL, sum(b) / 1024, sum(b) / 1048576 FROM bytes
