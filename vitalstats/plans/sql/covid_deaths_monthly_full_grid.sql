-- COVID-19 deaths 2020-2022 on the full grid of provinces, months, bands and sexes.
WITH c AS (
    SELECT DISTINCT id_evento_caso, residencia_provincia_id AS prov_id, sexo, edad,
           CAST(CASE WHEN regexp_matches(fecha_fallecimiento, '^[0-9]{8}$') THEN try_strptime(fecha_fallecimiento, '%Y%m%d')
                     WHEN regexp_matches(fecha_fallecimiento, '^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}$')
                     THEN try_strptime(replace(fecha_fallecimiento, '/', '-'), '%Y-%m-%d') END AS DATE) AS d
    FROM covid_cases
    WHERE clasificacion_resumen = 'Confirmado' AND residencia_pais_nombre = 'Argentina'
      AND residencia_provincia_id BETWEEN 2 AND 94 AND sexo IN ('F', 'M')
      AND edad_anios_meses = 'Años' AND edad >= 20 AND fallecido = 'SI'
), counts AS (
    SELECT prov_id, CAST(year(d) AS INTEGER) AS anio_def, CAST(month(d) AS INTEGER) AS mes_def,
           CASE WHEN edad BETWEEN 20 AND 39 THEN '20-39 años' WHEN edad BETWEEN 40 AND 49 THEN '40-49 años'
                WHEN edad BETWEEN 50 AND 59 THEN '50-59 años' WHEN edad BETWEEN 60 AND 69 THEN '60-69 años'
                WHEN edad BETWEEN 70 AND 79 THEN '70-79 años' ELSE '80+ años' END AS grupo_edad,
           CASE sexo WHEN 'F' THEN 'femenino' ELSE 'masculino' END AS sexo, count(*) AS n
    FROM c WHERE year(d) BETWEEN 2020 AND 2022 GROUP BY ALL
), grid AS (
    SELECT p.prov_id, p.prov_nombre, CAST(y AS INTEGER) AS anio_def, CAST(m AS INTEGER) AS mes_def, b AS grupo_edad, s AS sexo
    FROM provinces p, range(2020, 2023) t1(y), range(1, 13) t2(m),
         (VALUES ('20-39 años'), ('40-49 años'), ('50-59 años'), ('60-69 años'), ('70-79 años'), ('80+ años')) t3(b),
         (VALUES ('femenino'), ('masculino')) t4(s)
)
SELECT CASE WHEN prov_nombre IN ('Corrientes', 'Chaco', 'Formosa', 'Misiones') THEN 'NEA'
            WHEN prov_nombre IN ('Jujuy', 'Salta') THEN 'NOA1'
            WHEN prov_nombre = 'Tucumán' THEN 'NOA'
            WHEN prov_nombre IN ('Catamarca', 'Santiago del Estero') THEN 'NOA2'
            WHEN prov_nombre = 'Mendoza' THEN 'Cuyo1'
            WHEN prov_nombre IN ('La Rioja', 'San Juan', 'San Luis') THEN 'Cuyo2'
            WHEN prov_nombre IN ('La Pampa', 'Neuquén', 'Río Negro') THEN 'Patagonia Norte'
            WHEN prov_nombre IN ('Chubut', 'Santa Cruz', 'Tierra del Fuego') THEN 'Patagonia Sur'
            ELSE 'Centro' END AS region,
       g.prov_id, g.prov_nombre, g.anio_def, g.mes_def, g.grupo_edad, g.sexo, CAST(coalesce(n, 0) AS BIGINT) AS n_def_covid
FROM grid g LEFT JOIN counts c USING (prov_id, anio_def, mes_def, grupo_edad, sexo)
