-- Each distinct export row once, with how often it occurs.
SELECT row_id, batch_no, count(*) AS copies
FROM respondents
GROUP BY row_id, batch_no, submitted_at, account_code, age, income, education_years, city, satisfaction_score,
         purchase_amount, segment, signup_day, last_visit, zip_text, household_size, opted_in, is_member,
         region_code, legacy_score, comment
