-- Frequency of each stored value (null included) of five fields among confirmed cases.
WITH c AS (
    SELECT * FROM covid_cases WHERE clasificacion_resumen = 'Confirmado'
), f AS (
    SELECT 'sexo' AS column_name, sexo AS value, count(*) AS n FROM c GROUP BY 2
    UNION ALL SELECT 'edad_anios_meses', edad_anios_meses, count(*) FROM c GROUP BY 2
    UNION ALL SELECT 'residencia_pais_nombre', residencia_pais_nombre, count(*) FROM c GROUP BY 2
    UNION ALL SELECT 'residencia_provincia_nombre', residencia_provincia_nombre, count(*) FROM c GROUP BY 2
    UNION ALL SELECT 'fallecido', fallecido, count(*) FROM c GROUP BY 2
)
SELECT column_name, value, n,
       n / sum(n) OVER (PARTITION BY column_name) AS percent,
       CASE WHEN value IS NOT NULL
            THEN n / sum(n) FILTER (WHERE value IS NOT NULL) OVER (PARTITION BY column_name) END AS valid_percent
FROM f
