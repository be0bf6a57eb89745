-- Register deaths by region, cause group and month of 2020-2022 against the 2015-2019 mean of that month.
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
    SELECT CASE TRY_CAST(NULLIF(regexp_extract(region, '^[0-9]+'), '') AS INTEGER)
                WHEN 1 THEN 'Centro' WHEN 2 THEN 'NEA' WHEN 3 THEN 'NOA1' WHEN 4 THEN 'NOA'
                WHEN 5 THEN 'NOA2' WHEN 6 THEN 'Cuyo1' WHEN 7 THEN 'Cuyo2'
                WHEN 8 THEN 'Patagonia Norte' WHEN 9 THEN 'Patagonia Sur' END AS region,
           CASE WHEN g.code IS NOT NULL THEN 'Código basura'
                WHEN cod_causa_muerte_CIE10 BETWEEN 'E10' AND 'E14' THEN 'Diabetes mellitus'
                WHEN cod_causa_muerte_CIE10 BETWEEN 'J30' AND 'J99' THEN 'Enf. respiratoria crónica'
                WHEN cod_causa_muerte_CIE10 BETWEEN 'I00' AND 'I99' THEN 'Enf. cardiovascular'
                WHEN cod_causa_muerte_CIE10 BETWEEN 'C00' AND 'D48' THEN 'Neoplasias'
                ELSE 'Otra' END AS causa_def_c,
           anio_def, mes_def, cantidad
    FROM monthly_deaths LEFT JOIN garbage g ON cod_causa_muerte_CIE10 = g.code
    WHERE region <> '10.sin especificar.' AND sexo_nombre IN ('femenino', 'masculino')
      AND grupo_etario BETWEEN '02.de 20 a 39 anios' AND '07. de 80 anios y mas'
), totals AS (
    SELECT region, causa_def_c, anio_def, mes_def, coalesce(sum(cantidad), 0) AS total FROM d GROUP BY ALL
), pairs AS (
    SELECT DISTINCT region, causa_def_c FROM totals
), grid AS (
    SELECT p.region, p.causa_def_c, y.anio_def, m.mes_def
    FROM pairs p CROSS JOIN (SELECT unnest([2020, 2021, 2022]) AS anio_def) y
    CROSS JOIN (SELECT unnest(range(1, 13)) AS mes_def) m
), base AS (
    SELECT region, causa_def_c, mes_def, sum(total) / 5.0 AS baseline
    FROM totals WHERE anio_def BETWEEN 2015 AND 2019 GROUP BY ALL
), joined AS (
    SELECT g.region, g.causa_def_c, g.anio_def, g.mes_def,
           coalesce(o.total, 0) AS observed, coalesce(b.baseline, 0.0) AS baseline
    FROM grid g
    LEFT JOIN totals o ON g.region IS NOT DISTINCT FROM o.region AND g.causa_def_c = o.causa_def_c
                      AND g.anio_def = o.anio_def AND g.mes_def = o.mes_def
    LEFT JOIN base b ON g.region IS NOT DISTINCT FROM b.region AND g.causa_def_c = b.causa_def_c
                    AND g.mes_def = b.mes_def
)
SELECT region, causa_def_c, anio_def, mes_def, observed, baseline, observed - baseline AS excess,
       CASE WHEN baseline <> 0 THEN observed / baseline END AS ratio
FROM joined
