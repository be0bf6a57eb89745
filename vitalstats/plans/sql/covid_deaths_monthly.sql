-- Monthly COVID-19 deaths of adult confirmed residents on the grid of observed provinces x months x bands x sexes.
WITH c AS (
    SELECT DISTINCT * FROM covid_cases
    WHERE clasificacion_resumen = 'Confirmado' AND residencia_pais_nombre = 'Argentina'
      AND residencia_provincia_id BETWEEN 2 AND 94 AND sexo IN ('F', 'M')
      AND edad_anios_meses = 'Años' AND edad >= 20 AND fallecido = 'SI'
), k AS (
    SELECT CASE WHEN residencia_provincia_nombre IN ('Corrientes', 'Chaco', 'Formosa', 'Misiones') THEN 'NEA'
                WHEN residencia_provincia_nombre IN ('Jujuy', 'Salta') THEN 'NOA1'
                WHEN residencia_provincia_nombre IN ('Tucumán') THEN 'NOA'
                WHEN residencia_provincia_nombre IN ('Catamarca', 'Santiago del Estero') THEN 'NOA2'
                WHEN residencia_provincia_nombre IN ('Mendoza') THEN 'Cuyo1'
                WHEN residencia_provincia_nombre IN ('La Rioja', 'San Juan', 'San Luis') THEN 'Cuyo2'
                WHEN residencia_provincia_nombre IN ('La Pampa', 'Neuquén', 'Río Negro') THEN 'Patagonia Norte'
                WHEN residencia_provincia_nombre IN ('Chubut', 'Santa Cruz', 'Tierra del Fuego') THEN 'Patagonia Sur'
                ELSE 'Centro' END AS region,
           residencia_provincia_id AS prov_id,
           residencia_provincia_nombre AS prov_nombre,
           year(died) AS anio_def, month(died) AS mes_def,
           CASE WHEN edad BETWEEN 20 AND 39 THEN '20-39 años' WHEN edad BETWEEN 40 AND 49 THEN '40-49 años'
                WHEN edad BETWEEN 50 AND 59 THEN '50-59 años' WHEN edad BETWEEN 60 AND 69 THEN '60-69 años'
                WHEN edad BETWEEN 70 AND 79 THEN '70-79 años' ELSE '80+ años' END AS grupo_edad,
           CASE sexo WHEN 'F' THEN 'femenino' WHEN 'M' THEN 'masculino' END AS sexo
    FROM (SELECT *, CAST(try_strptime(fecha_fallecimiento, ['%Y-%m-%d', '%Y/%m/%d', '%Y%m%d']) AS DATE) AS died FROM c)
), counts AS (
    SELECT region, prov_id, prov_nombre, anio_def, mes_def, grupo_edad, sexo, count(*) AS n FROM k GROUP BY ALL
), grid AS (
    SELECT * FROM (SELECT DISTINCT region, prov_id, prov_nombre FROM k)
    CROSS JOIN (SELECT DISTINCT anio_def FROM k)
    CROSS JOIN (SELECT DISTINCT mes_def FROM k)
    CROSS JOIN (SELECT DISTINCT grupo_edad FROM k)
    CROSS JOIN (SELECT DISTINCT sexo FROM k)
)
SELECT g.region, g.prov_id, g.prov_nombre, g.anio_def, g.mes_def, g.grupo_edad, g.sexo,
       coalesce(counts.n, 0) AS n_def_covid
FROM grid g LEFT JOIN counts
  ON g.region IS NOT DISTINCT FROM counts.region AND g.prov_id IS NOT DISTINCT FROM counts.prov_id
 AND g.prov_nombre IS NOT DISTINCT FROM counts.prov_nombre AND g.anio_def IS NOT DISTINCT FROM counts.anio_def
 AND g.mes_def IS NOT DISTINCT FROM counts.mes_def AND g.grupo_edad IS NOT DISTINCT FROM counts.grupo_edad
 AND g.sexo IS NOT DISTINCT FROM counts.sexo
