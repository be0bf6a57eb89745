-- Yearly deaths by cause with those under garbage codes shared out in proportion.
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
    SELECT TRY_CAST(NULLIF(regexp_extract(jurisdiccion, '[0-9]+'), '') AS INTEGER) AS prov_id, anio_def, sexo_nombre AS sexo,
           CASE TRY_CAST(NULLIF(regexp_extract(grupo_etario, '^[0-9]+'), '') AS INTEGER)
                WHEN 2 THEN '20-39 años' WHEN 3 THEN '40-49 años' WHEN 4 THEN '50-59 años'
                WHEN 5 THEN '60-69 años' WHEN 6 THEN '70-79 años' WHEN 7 THEN '80+ años' END AS grupo_etario,
           CASE WHEN g.code IS NOT NULL THEN 'Código basura'
                WHEN cod_causa_muerte_CIE10 BETWEEN 'E10' AND 'E14' THEN 'Diabetes mellitus'
                WHEN cod_causa_muerte_CIE10 BETWEEN 'J30' AND 'J99' THEN 'Enf. respiratoria crónica'
                WHEN cod_causa_muerte_CIE10 BETWEEN 'I00' AND 'I99' THEN 'Enf. cardiovascular'
                WHEN cod_causa_muerte_CIE10 BETWEEN 'C00' AND 'D48' THEN 'Neoplasias'
                ELSE 'Otra' END AS causa_def_c,
           coalesce(sum(cantidad), 0) AS certified
    FROM monthly_deaths LEFT JOIN garbage g ON cod_causa_muerte_CIE10 = g.code
    WHERE region <> '10.sin especificar.' AND sexo_nombre IN ('femenino', 'masculino')
      AND grupo_etario BETWEEN '02.de 20 a 39 anios' AND '07. de 80 anios y mas'
    GROUP BY ALL
), s AS (
    SELECT prov_id, anio_def, sexo, grupo_etario,
           coalesce(sum(certified) FILTER (WHERE causa_def_c = 'Código basura'), 0) AS garbage,
           coalesce(sum(certified) FILTER (WHERE causa_def_c <> 'Código basura'), 0) AS others
    FROM d GROUP BY ALL
), shared AS (
    SELECT d.*, CASE WHEN others > 0 THEN garbage * certified / others ELSE 0.0 END AS received
    FROM d JOIN s ON d.prov_id IS NOT DISTINCT FROM s.prov_id AND d.anio_def = s.anio_def AND d.sexo = s.sexo
                 AND d.grupo_etario IS NOT DISTINCT FROM s.grupo_etario
    WHERE causa_def_c <> 'Código basura' OR others = 0
)
SELECT prov_id, anio_def, sexo, grupo_etario, causa_def_c, certified, received, certified + received AS corrected FROM shared
