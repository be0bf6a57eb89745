-- Diabetes deaths at 15+ per census epoch, year, province, four bands and sex.
WITH reg AS (
    SELECT anio, jurisdiccion_de_residencia_id, cie10_causa_id, sexo_id, sexo, grupo_edad, cantidad FROM annual_deaths
    UNION ALL
    SELECT anio, jurisdiccion_de_residencia_id, cie10_causa_id, sexo_id, sexo, grupo_edad, cantidad FROM annual_deaths_2023
), dm AS (
    SELECT anio AS anio_defun, jurisdiccion_de_residencia_id AS prov_id,
           CASE CAST(regexp_extract(grupo_edad, '^[0-9]+') AS INTEGER)
                WHEN 2 THEN '15 a 34 años' WHEN 3 THEN '35 a 54 años'
                WHEN 4 THEN '55 a 74 años' WHEN 5 THEN '75+ años' END AS grupo_edad,
           sexo, cantidad
    FROM reg
    WHERE NOT coalesce(jurisdiccion_de_residencia_id IN (98, 99), false)
      AND sexo_id BETWEEN 1 AND 2
      AND grupo_edad BETWEEN '02.De 15 a 34 anios' AND '05.De 75 anios y mas'
      AND cie10_causa_id BETWEEN 'E10' AND 'E14'
), g AS (
    SELECT anio_defun, prov_id, grupo_edad, sexo, CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS defun_dm
    FROM dm GROUP BY ALL
)
SELECT CAST(CASE WHEN anio_defun BETWEEN 2005 AND 2009 THEN 2001
                 WHEN anio_defun BETWEEN 2010 AND 2019 THEN 2010 ELSE 2022 END AS INTEGER) AS anio_censo,
       anio_defun, g.prov_id, p.prov_nombre, grupo_edad, sexo, defun_dm
FROM g LEFT JOIN provinces p ON g.prov_id = p.prov_id
