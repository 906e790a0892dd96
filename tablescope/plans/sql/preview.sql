-- The first ten rows of the export table in batch and row order, with their rank.
SELECT (row_number() OVER (ORDER BY batch_no, row_id))::INTEGER AS preview_rank, *
FROM respondents ORDER BY batch_no, row_id LIMIT 10
