-- Export rows with no gap among age, income, education years and satisfaction.
SELECT row_id, age, income, education_years, satisfaction_score
FROM respondents
WHERE age IS NOT NULL AND NOT isnan(age) AND income IS NOT NULL AND NOT isnan(income)
  AND education_years IS NOT NULL AND satisfaction_score IS NOT NULL
