-- Each distinct failing line-list version with the reason it fails.
WITH c AS (
    SELECT c.*, p.prov_id AS known
    FROM covid_cases c LEFT JOIN provinces p ON c.residencia_provincia_id = p.prov_id
), f AS (
    SELECT id_evento_caso, ultima_actualizacion,
           list_bool_or([d IS NOT NULL AND d <> ''
                         AND try_strptime(d, ['%Y-%m-%d', '%Y/%m/%d', '%Y%m%d']) IS NULL
                         FOR d IN [fecha_inicio_sintomas, fecha_apertura, fecha_internacion,
                                   fecha_cui_intensivo, fecha_fallecimiento, fecha_diagnostico]]) AS bad_date,
           edad IS NULL OR edad < 0 OR coalesce(edad_anios_meses NOT IN ('Años', 'Meses'), true)
               OR (edad_anios_meses = 'Años' AND edad > 120) AS bad_age,
           coalesce(sexo NOT IN ('F', 'M', 'NR'), true) AS bad_sex,
           NOT (coalesce(residencia_provincia_id = 99, false) OR known IS NOT NULL) AS bad_province,
           fallecido = 'SI' AND (fecha_fallecimiento IS NULL OR fecha_fallecimiento = '') AS death_without_date
    FROM c
)
SELECT DISTINCT id_evento_caso, ultima_actualizacion, reason FROM (
    SELECT id_evento_caso, ultima_actualizacion, 'bad_date' AS reason FROM f WHERE bad_date
    UNION ALL SELECT id_evento_caso, ultima_actualizacion, 'bad_age' FROM f WHERE bad_age
    UNION ALL SELECT id_evento_caso, ultima_actualizacion, 'bad_sex' FROM f WHERE bad_sex
    UNION ALL SELECT id_evento_caso, ultima_actualizacion, 'bad_province' FROM f WHERE bad_province
    UNION ALL SELECT id_evento_caso, ultima_actualizacion, 'death_without_date' FROM f WHERE death_without_date
)
