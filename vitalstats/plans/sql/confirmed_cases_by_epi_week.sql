-- Confirmed cases per province, opening year and epidemiological week.
WITH c AS (
    SELECT DISTINCT id_evento_caso, residencia_provincia_id AS prov_id, sepi_apertura AS semana,
           CAST(CASE WHEN regexp_matches(fecha_apertura, '^[0-9]{8}$') THEN try_strptime(fecha_apertura, '%Y%m%d')
                     WHEN regexp_matches(fecha_apertura, '^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}$')
                     THEN try_strptime(replace(fecha_apertura, '/', '-'), '%Y-%m-%d') END AS DATE) AS d
    FROM covid_cases WHERE clasificacion_resumen = 'Confirmado'
)
SELECT prov_id, CAST(year(d) AS INTEGER) AS anio, semana, count(*) AS confirmed FROM c GROUP BY ALL
