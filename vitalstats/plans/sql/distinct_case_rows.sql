-- The line list without exact repeated rows.
SELECT DISTINCT * FROM covid_cases
