-- COVID-19 deaths of adult confirmed residents beside all registered adult deaths per province and month, 2020-2022.
WITH cases AS (
    SELECT DISTINCT id_evento_caso, residencia_provincia_id AS prov_id,
           CAST(try_strptime(fecha_fallecimiento, ['%Y-%m-%d', '%Y/%m/%d', '%Y%m%d']) AS DATE) AS died
    FROM covid_cases
    WHERE clasificacion_resumen = 'Confirmado' AND residencia_pais_nombre = 'Argentina'
      AND residencia_provincia_id BETWEEN 2 AND 94 AND sexo IN ('F', 'M')
      AND edad_anios_meses = 'Años' AND edad >= 20 AND fallecido = 'SI'
), covid AS (
    SELECT prov_id, year(died) AS anio_def, month(died) AS mes_def, count(*) AS covid
    FROM cases WHERE died IS NOT NULL GROUP BY ALL
), reg AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(jurisdiccion, '[0-9]+'), '') AS INTEGER) AS prov_id,
           anio_def, mes_def, coalesce(sum(cantidad), 0) AS register
    FROM monthly_deaths
    WHERE region <> '10.sin especificar.' AND sexo_nombre IN ('femenino', 'masculino')
      AND grupo_etario BETWEEN '02.de 20 a 39 anios' AND '07. de 80 anios y mas'
    GROUP BY ALL
)
SELECT prov_id, anio_def, mes_def,
       coalesce(covid, 0) AS covid,
       coalesce(register, 0) AS register,
       CASE WHEN coalesce(register, 0) <> 0 THEN coalesce(covid, 0) / register END AS share
FROM covid FULL JOIN reg USING (prov_id, anio_def, mes_def)
WHERE prov_id IS NOT NULL AND mes_def IS NOT NULL AND anio_def BETWEEN 2020 AND 2022
