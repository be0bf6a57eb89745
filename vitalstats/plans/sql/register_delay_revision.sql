-- Monthly deaths by province and cause in two deliveries of the register.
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
), both_registers AS (
    SELECT *, true AS is_first FROM monthly_deaths
    UNION ALL BY NAME
    SELECT *, false AS is_first FROM monthly_deaths_later
), d AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(jurisdiccion, '[0-9]+'), '') AS INTEGER) AS prov_id, CASE WHEN g.code IS NOT NULL THEN 'Código basura'
                WHEN cod_causa_muerte_CIE10 BETWEEN 'E10' AND 'E14' THEN 'Diabetes mellitus'
                WHEN cod_causa_muerte_CIE10 BETWEEN 'J30' AND 'J99' THEN 'Enf. respiratoria crónica'
                WHEN cod_causa_muerte_CIE10 BETWEEN 'I00' AND 'I99' THEN 'Enf. cardiovascular'
                WHEN cod_causa_muerte_CIE10 BETWEEN 'C00' AND 'D48' THEN 'Neoplasias'
                ELSE 'Otra' END AS causa_def_c,
           anio_def, mes_def,
           bool_or(is_first) AS in_first,
           coalesce(sum(cantidad) FILTER (WHERE is_first), 0) AS first_n,
           coalesce(sum(cantidad) FILTER (WHERE NOT is_first), 0) AS later_n
    FROM both_registers LEFT JOIN garbage g ON cod_causa_muerte_CIE10 = g.code
    WHERE region <> '10.sin especificar.' AND sexo_nombre IN ('femenino', 'masculino')
      AND grupo_etario BETWEEN '02.de 20 a 39 anios' AND '07. de 80 anios y mas'
    GROUP BY ALL
)
SELECT prov_id, causa_def_c, anio_def, mes_def,
       (SELECT max(anio_def * 12 + mes_def) FROM d WHERE in_first) - (anio_def * 12 + mes_def) AS delay,
       first_n, later_n, later_n - first_n AS revision, CASE WHEN first_n <> 0 THEN later_n / first_n END AS ratio
FROM d
