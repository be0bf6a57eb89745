-- Register rows by cause group before and after the garbage-code override, on the full cross of observed groups.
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
    SELECT CASE WHEN cod_causa_muerte_CIE10 BETWEEN 'E10' AND 'E14' THEN 'Diabetes mellitus'
                WHEN cod_causa_muerte_CIE10 BETWEEN 'J30' AND 'J99' THEN 'Enf. respiratoria crónica'
                WHEN cod_causa_muerte_CIE10 BETWEEN 'I00' AND 'I99' THEN 'Enf. cardiovascular'
                WHEN cod_causa_muerte_CIE10 BETWEEN 'C00' AND 'D48' THEN 'Neoplasias'
                ELSE 'Otra' END AS causa_def,
           g.code IS NOT NULL AS is_garbage
    FROM monthly_deaths LEFT JOIN garbage g ON cod_causa_muerte_CIE10 = g.code
    WHERE region <> '10.sin especificar.' AND sexo_nombre IN ('femenino', 'masculino')
      AND grupo_etario BETWEEN '02.de 20 a 39 anios' AND '07. de 80 anios y mas'
), c AS (
    SELECT causa_def, CASE WHEN is_garbage THEN 'Código basura' ELSE causa_def END AS causa_def_c FROM d
), counts AS (
    SELECT causa_def, causa_def_c, count(*) AS n FROM c GROUP BY ALL
)
SELECT a.causa_def, b.causa_def_c, coalesce(counts.n, 0) AS n
FROM (SELECT DISTINCT causa_def FROM c) a
CROSS JOIN (SELECT DISTINCT causa_def_c FROM c) b
LEFT JOIN counts ON counts.causa_def = a.causa_def AND counts.causa_def_c = b.causa_def_c
