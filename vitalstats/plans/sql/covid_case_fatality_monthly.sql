-- Confirmed resident cases, deaths and case fatality per province and opening month.
WITH c AS (
    SELECT DISTINCT id_evento_caso, residencia_provincia_id AS prov_id, fallecido,
           CAST(CASE WHEN regexp_matches(fecha_apertura, '^[0-9]{8}$') THEN try_strptime(fecha_apertura, '%Y%m%d')
                     WHEN regexp_matches(fecha_apertura, '^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}$')
                     THEN try_strptime(replace(fecha_apertura, '/', '-'), '%Y-%m-%d') END AS DATE) AS d
    FROM covid_cases
    WHERE clasificacion_resumen = 'Confirmado' AND residencia_pais_nombre = 'Argentina'
      AND residencia_provincia_id BETWEEN 2 AND 94
)
SELECT prov_id, CAST(year(d) AS INTEGER) AS anio, CAST(month(d) AS INTEGER) AS mes, count(*) AS cases,
       count(*) FILTER (WHERE fallecido = 'SI') AS deaths,
       count(*) FILTER (WHERE fallecido = 'SI') / count(*) AS cfr
FROM c GROUP BY ALL
