-- Deaths at 15+ per year, province, four bands, sex and cause group.
WITH reg AS (
    SELECT anio, jurisdiccion_de_residencia_id, cie10_causa_id, sexo_id, sexo, grupo_edad, cantidad FROM annual_deaths
    UNION ALL
    SELECT anio, jurisdiccion_de_residencia_id, cie10_causa_id, sexo_id, sexo, grupo_edad, cantidad FROM annual_deaths_2023
), adult AS (
    SELECT anio AS anio_defun, jurisdiccion_de_residencia_id AS prov_id,
           CASE CAST(regexp_extract(grupo_edad, '^[0-9]+') AS INTEGER)
                WHEN 2 THEN '15 a 34 años' WHEN 3 THEN '35 a 54 años'
                WHEN 4 THEN '55 a 74 años' WHEN 5 THEN '75+ años' END AS grupo_edad,
           sexo,
           CASE WHEN cie10_causa_id BETWEEN 'E10' AND 'E14' THEN 'Diabetes mellitus'
                WHEN cie10_causa_id BETWEEN 'J30' AND 'J99' THEN 'Enf. respiratoria crónica'
                WHEN cie10_causa_id BETWEEN 'I00' AND 'I99' THEN 'Enf. cardiovascular'
                WHEN cie10_causa_id BETWEEN 'C00' AND 'D48' THEN 'Neoplasias'
                ELSE 'Otra' END AS causa_def,
           cantidad
    FROM reg
    WHERE NOT coalesce(jurisdiccion_de_residencia_id IN (98, 99), false)
      AND sexo_id BETWEEN 1 AND 2
      AND grupo_edad BETWEEN '02.De 15 a 34 anios' AND '05.De 75 anios y mas'
), g AS (
    SELECT anio_defun, prov_id, grupo_edad, sexo, causa_def, CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS deaths
    FROM adult GROUP BY ALL
)
SELECT anio_defun, g.prov_id, p.prov_nombre, grupo_edad, sexo, causa_def, deaths
FROM g LEFT JOIN provinces p ON g.prov_id = p.prov_id
