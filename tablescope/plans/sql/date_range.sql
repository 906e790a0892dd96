-- Start, end and whole-day span of the export table's first date column (its submission time).
SELECT 'submitted_at' AS column_name, strftime(min(submitted_at), '%Y-%m-%d') AS start,
       strftime(max(submitted_at), '%Y-%m-%d') AS "end",
       floor((epoch_us(max(submitted_at)) - epoch_us(min(submitted_at))) / 86400000000.0)::BIGINT AS days_span
FROM respondents HAVING count(submitted_at) > 0
