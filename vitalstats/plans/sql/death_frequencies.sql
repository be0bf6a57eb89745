-- Frequency of each stored value (null included) of five fields of the monthly register, counting rows.
WITH f AS (
    SELECT 'region' AS column_name, region AS value, count(*) AS n FROM monthly_deaths GROUP BY 2
    UNION ALL SELECT 'jurisdiccion', jurisdiccion, count(*) FROM monthly_deaths GROUP BY 2
    UNION ALL SELECT 'sexo_nombre', sexo_nombre, count(*) FROM monthly_deaths GROUP BY 2
    UNION ALL SELECT 'grupo_etario', grupo_etario, count(*) FROM monthly_deaths GROUP BY 2
    UNION ALL SELECT 'grupo_causa_defuncion_CIE10', grupo_causa_defuncion_CIE10, count(*) FROM monthly_deaths GROUP BY 2
)
SELECT column_name, value, n,
       n / sum(n) OVER (PARTITION BY column_name) AS percent,
       CASE WHEN value IS NOT NULL
            THEN n / sum(n) FILTER (WHERE value IS NOT NULL) OVER (PARTITION BY column_name) END AS valid_percent
FROM f
