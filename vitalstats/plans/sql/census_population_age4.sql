-- Census population by census year, province, four bands from 15 and sex.
WITH cells AS (
    SELECT DISTINCT path, sheet_index, row, col, value FROM workbook_cells
    WHERE sheet_index = 1 AND path IN ('raw/census_2001_population_age_sex.xlsx',
                                       'raw/census_2010_population_age_sex.xlsx',
                                       'raw/census_2022_population_age_sex.xlsx') AND col IN (2, 3, 4)
), grid AS (
    SELECT path, row, max(value) FILTER (WHERE col = 2) AS label, max(value) FILTER (WHERE col = 3) AS c3,
           max(value) FILTER (WHERE col = 4) AS c4
    FROM cells GROUP BY ALL
), filled AS (
    SELECT *, last_value(CASE WHEN starts_with(label, 'AREA') THEN CAST(regexp_extract(label, '[0-9]+') AS INTEGER) END
                         IGNORE NULLS) OVER (PARTITION BY path ORDER BY row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prov_id,
           CAST(regexp_extract(path, 'census_([0-9]{4})', 1) AS INTEGER) AS anio_censo,
           TRY_CAST(regexp_extract(label, '^[0-9]+') AS INTEGER) AS lower
    FROM grid
), ages AS (
    SELECT anio_censo, prov_id,
           CASE WHEN lower BETWEEN 15 AND 34 THEN '15 a 34 años' WHEN lower BETWEEN 35 AND 54 THEN '35 a 54 años'
                WHEN lower BETWEEN 55 AND 74 THEN '55 a 74 años' ELSE '75+ años' END AS grupo_edad,
           CASE WHEN anio_censo = 2022 THEN c4 ELSE c3 END AS masculino,
           CASE WHEN anio_censo = 2022 THEN c3 ELSE c4 END AS femenino
    FROM filled WHERE lower >= 15
), long AS (
    SELECT anio_censo, prov_id, grupo_edad, 'masculino' AS sexo, masculino AS raw FROM ages
    UNION ALL SELECT anio_censo, prov_id, grupo_edad, 'femenino', femenino FROM ages
)
SELECT anio_censo, prov_id, grupo_edad, sexo,
       CAST(sum(coalesce(TRY_CAST(replace(nullif(regexp_extract(raw, '-?[0-9][0-9,]*(\.[0-9]+)?'), ''), ',', '') AS DOUBLE), 0)) AS BIGINT) AS poblacion
FROM long GROUP BY ALL
