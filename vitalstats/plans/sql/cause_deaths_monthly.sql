-- Monthly register deaths at ages 20+ by province, region, sex, band and cause group, garbage codes apart.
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
    SELECT TRY_CAST(NULLIF(regexp_extract(jurisdiccion, '[0-9]+'), '') AS INTEGER) AS prov_id, *
    FROM monthly_deaths
    WHERE region <> '10.sin especificar.' AND sexo_nombre IN ('femenino', 'masculino')
      AND grupo_etario BETWEEN '02.de 20 a 39 anios' AND '07. de 80 anios y mas'
)
SELECT d.prov_id,
       CASE WHEN d.prov_id = 14 THEN 'Córdoba' WHEN d.prov_id = 30 THEN 'Entre Ríos'
            WHEN d.prov_id = 6 THEN 'Buenos Aires' WHEN d.prov_id = 90 THEN 'Tucumán'
            WHEN d.prov_id = 99 THEN NULL
            ELSE regexp_replace(jurisdiccion, '[0-9.]', '', 'g') END AS prov_nombre,
       CASE TRY_CAST(NULLIF(regexp_extract(region, '^[0-9]+'), '') AS INTEGER)
            WHEN 1 THEN 'Centro' WHEN 2 THEN 'NEA' WHEN 3 THEN 'NOA1' WHEN 4 THEN 'NOA'
            WHEN 5 THEN 'NOA2' WHEN 6 THEN 'Cuyo1' WHEN 7 THEN 'Cuyo2'
            WHEN 8 THEN 'Patagonia Norte' WHEN 9 THEN 'Patagonia Sur' END AS region,
       anio_def, mes_def, sexo_nombre AS sexo,
       CASE TRY_CAST(NULLIF(regexp_extract(grupo_etario, '^[0-9]+'), '') AS INTEGER)
            WHEN 2 THEN '20-39 años' WHEN 3 THEN '40-49 años' WHEN 4 THEN '50-59 años'
            WHEN 5 THEN '60-69 años' WHEN 6 THEN '70-79 años' WHEN 7 THEN '80+ años' END AS grupo_etario,
       CASE WHEN g.code IS NOT NULL THEN 'Código basura'
            WHEN cod_causa_muerte_CIE10 BETWEEN 'E10' AND 'E14' THEN 'Diabetes mellitus'
            WHEN cod_causa_muerte_CIE10 BETWEEN 'J30' AND 'J99' THEN 'Enf. respiratoria crónica'
            WHEN cod_causa_muerte_CIE10 BETWEEN 'I00' AND 'I99' THEN 'Enf. cardiovascular'
            WHEN cod_causa_muerte_CIE10 BETWEEN 'C00' AND 'D48' THEN 'Neoplasias'
            ELSE 'Otra' END AS causa_def_c,
       coalesce(sum(cantidad), 0) AS n
FROM d LEFT JOIN garbage g ON d.cod_causa_muerte_CIE10 = g.code
GROUP BY ALL
