-- Days from symptom onset to diagnosis of distinct confirmed cases per province and diagnosis month.
WITH c AS (
    SELECT DISTINCT * FROM covid_cases WHERE clasificacion_resumen = 'Confirmado'
), d AS (
    SELECT residencia_provincia_id AS prov_id,
           CAST(try_strptime(fecha_inicio_sintomas, ['%Y-%m-%d', '%Y/%m/%d', '%Y%m%d']) AS DATE) AS onset,
           CAST(try_strptime(fecha_diagnostico, ['%Y-%m-%d', '%Y/%m/%d', '%Y%m%d']) AS DATE) AS diagnosed
    FROM c
), k AS (
    SELECT prov_id, year(diagnosed) AS anio, month(diagnosed) AS mes, diagnosed - onset AS delay
    FROM d WHERE onset IS NOT NULL AND diagnosed IS NOT NULL AND diagnosed - onset >= 0
)
SELECT prov_id, anio, mes, count(*) AS cases, avg(delay) AS mean_delay,
       quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.9) AS p90_delay
FROM k GROUP BY prov_id, anio, mes
