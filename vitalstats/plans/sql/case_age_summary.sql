-- Summary of the recorded age of confirmed cases, repeats included, ages as stored.
SELECT count(edad) AS n,
       count(*) - count(edad) AS nulls,
       min(edad) AS min_age,
       quantile_cont(edad, 0.25) AS q1,
       quantile_cont(edad, 0.5) AS median,
       avg(edad) AS mean,
       quantile_cont(edad, 0.75) AS q3,
       max(edad) AS max_age
FROM covid_cases
WHERE clasificacion_resumen = 'Confirmado'
