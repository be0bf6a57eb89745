-- Classification and death status before (line list) and after (merged) per case.
WITH v AS (
    SELECT id_evento_caso, ultima_actualizacion, clasificacion_resumen, fallecido, 0 AS src FROM covid_cases
    UNION ALL
    SELECT id_evento_caso, ultima_actualizacion, clasificacion_resumen, fallecido, 1 FROM case_updates
), after AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_evento_caso
                                               ORDER BY ultima_actualizacion DESC, src DESC) AS rn FROM v) WHERE rn = 1
), before AS (
    SELECT DISTINCT id_evento_caso, clasificacion_resumen, fallecido FROM covid_cases
)
SELECT b.clasificacion_resumen AS clasificacion_before, a.clasificacion_resumen AS clasificacion_after,
       b.fallecido AS fallecido_before, a.fallecido AS fallecido_after, count(*) AS cases
FROM before b JOIN after a USING (id_evento_caso) GROUP BY ALL
