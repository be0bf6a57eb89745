-- Monthly COVID-19 deaths by province over each case's current version (latest stamp, an update winning a tie).
WITH v AS (
    SELECT *, 0 AS src FROM covid_cases
    UNION ALL BY NAME
    SELECT *, 1 AS src FROM case_updates
), cur AS (
    SELECT * FROM v
    QUALIFY row_number() OVER (PARTITION BY id_evento_caso ORDER BY ultima_actualizacion DESC, src DESC) = 1
)
SELECT residencia_provincia_id AS prov_id, year(died) AS anio_def, month(died) AS mes_def, count(*) AS n_def_covid
FROM (SELECT *, CAST(try_strptime(fecha_fallecimiento, ['%Y-%m-%d', '%Y/%m/%d', '%Y%m%d']) AS DATE) AS died FROM cur)
WHERE clasificacion_resumen = 'Confirmado' AND residencia_pais_nombre = 'Argentina'
  AND residencia_provincia_id BETWEEN 2 AND 94 AND sexo IN ('F', 'M')
  AND edad_anios_meses = 'Años' AND edad >= 20 AND fallecido = 'SI'
GROUP BY ALL
