-- Latest version per case over the line list and the update feed; updates win ties.
WITH v AS (
    SELECT *, 0 AS src FROM covid_cases
    UNION ALL BY NAME
    SELECT *, 1 AS src FROM case_updates
), r AS (
    SELECT *, row_number() OVER (PARTITION BY id_evento_caso ORDER BY ultima_actualizacion DESC, src DESC) AS rn FROM v
)
SELECT id_evento_caso, sexo, edad, edad_anios_meses, residencia_pais_nombre, residencia_provincia_nombre,
       residencia_departamento_nombre, carga_provincia_nombre, fecha_inicio_sintomas, fecha_apertura,
       sepi_apertura, fecha_internacion, cuidado_intensivo, fecha_cui_intensivo, fallecido, fecha_fallecimiento,
       asistencia_respiratoria_mecanica, carga_provincia_id, origen_financiamiento, clasificacion,
       clasificacion_resumen, residencia_provincia_id, fecha_diagnostico, residencia_departamento_id,
       ultima_actualizacion
FROM r WHERE rn = 1
