-- Share of registered adult deaths certified with a garbage code, per province and year.
WITH r AS (
    SELECT row,
           max(value) FILTER (WHERE col = 1) AS cause,
           max(value) FILTER (WHERE col = 2) AS icd10
    FROM workbook_cells
    WHERE path = 'raw/cause_icd_code_map_2024.xlsx' AND sheet_index = 1 AND row > 2 AND col IN (1, 2)
    GROUP BY row
), garbage AS (
    SELECT DISTINCT code FROM (
        SELECT regexp_replace(piece, '^\s+|\s+$', '', 'g') AS code
        FROM r, unnest(string_split(replace(regexp_replace(icd10, '\.[0-9]', '', 'g'), '-', ','), ',')) AS t(piece)
        WHERE cause LIKE '%Garbage%'
    ) WHERE code <> ''
), d AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(jurisdiccion, '[0-9]+'), '') AS INTEGER) AS prov_id,
           anio_def, cantidad, g.code IS NOT NULL AS is_garbage
    FROM monthly_deaths LEFT JOIN garbage g ON cod_causa_muerte_CIE10 = g.code
    WHERE region <> '10.sin especificar.' AND sexo_nombre IN ('femenino', 'masculino')
      AND grupo_etario BETWEEN '02.de 20 a 39 anios' AND '07. de 80 anios y mas'
), s AS (
    SELECT prov_id, anio_def,
           coalesce(sum(cantidad), 0) AS deaths,
           coalesce(sum(cantidad) FILTER (WHERE is_garbage), 0) AS garbage
    FROM d GROUP BY prov_id, anio_def
)
SELECT prov_id, anio_def, deaths, garbage, CASE WHEN deaths <> 0 THEN garbage / deaths END AS share FROM s
