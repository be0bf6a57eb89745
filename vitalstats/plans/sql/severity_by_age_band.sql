-- Intensive care, ventilation and death among adult confirmed residents by band and sex.
WITH c AS (
    SELECT DISTINCT id_evento_caso, sexo, edad, cuidado_intensivo, asistencia_respiratoria_mecanica, fallecido
    FROM covid_cases
    WHERE clasificacion_resumen = 'Confirmado' AND residencia_pais_nombre = 'Argentina'
      AND residencia_provincia_id BETWEEN 2 AND 94 AND sexo IN ('F', 'M')
      AND edad_anios_meses = 'Años' AND edad >= 20
), g AS (
    SELECT CASE WHEN edad BETWEEN 20 AND 39 THEN '20-39 años' WHEN edad BETWEEN 40 AND 49 THEN '40-49 años'
                WHEN edad BETWEEN 50 AND 59 THEN '50-59 años' WHEN edad BETWEEN 60 AND 69 THEN '60-69 años'
                WHEN edad BETWEEN 70 AND 79 THEN '70-79 años' ELSE '80+ años' END AS grupo_edad,
           CASE sexo WHEN 'F' THEN 'femenino' WHEN 'M' THEN 'masculino' END AS sexo,
           count(*) AS cases,
           count(*) FILTER (WHERE cuidado_intensivo = 'SI') AS icu,
           count(*) FILTER (WHERE asistencia_respiratoria_mecanica = 'SI') AS ventilated,
           count(*) FILTER (WHERE fallecido = 'SI') AS deaths
    FROM c GROUP BY ALL
)
SELECT *, icu / cases AS icu_share, deaths / cases AS death_share FROM g
