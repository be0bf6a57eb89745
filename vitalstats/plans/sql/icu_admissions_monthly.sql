-- Intensive care admissions of confirmed cases per province and admission month.
WITH c AS (
    SELECT DISTINCT id_evento_caso, residencia_provincia_id AS prov_id, fallecido, asistencia_respiratoria_mecanica,
           CAST(CASE WHEN regexp_matches(fecha_cui_intensivo, '^[0-9]{8}$') THEN try_strptime(fecha_cui_intensivo, '%Y%m%d')
                     WHEN regexp_matches(fecha_cui_intensivo, '^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}$')
                     THEN try_strptime(replace(fecha_cui_intensivo, '/', '-'), '%Y-%m-%d') END AS DATE) AS d
    FROM covid_cases WHERE clasificacion_resumen = 'Confirmado' AND cuidado_intensivo = 'SI'
)
SELECT prov_id, CAST(year(d) AS INTEGER) AS anio, CAST(month(d) AS INTEGER) AS mes, count(*) AS admissions,
       count(*) FILTER (WHERE fallecido = 'SI') AS deaths,
       count(*) FILTER (WHERE asistencia_respiratoria_mecanica = 'SI') AS ventilated
FROM c GROUP BY ALL
