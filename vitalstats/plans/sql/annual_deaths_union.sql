-- Both annual death files appended by column name.
SELECT anio, jurisdiccion_de_residencia_id, jurisdicion_residencia_nombre, cie10_causa_id,
       cie10_clasificacion, sexo_id, sexo, grupo_edad, cantidad
FROM annual_deaths
UNION ALL
SELECT anio, jurisdiccion_de_residencia_id, jurisdicion_residencia_nombre, cie10_causa_id,
       cie10_clasificacion, sexo_id, sexo, grupo_edad, cantidad
FROM annual_deaths_2023
