-- Rows and deaths of the monthly register failing each of seven checks.
WITH d AS (
    SELECT m.*, coalesce(m.cantidad, 0) AS w,
           TRY_CAST(NULLIF(regexp_extract(m.jurisdiccion, '[0-9]+'), '') AS INTEGER) AS pid,
           TRY_CAST(NULLIF(regexp_extract(m.grupo_etario, '^[0-9]+'), '') AS INTEGER) AS age_code
    FROM monthly_deaths m
), f AS (
    SELECT d.*,
           coalesce(cantidad < 1, true) AS bad_weight,
           coalesce(NOT regexp_full_match(cod_causa_muerte_CIE10, '[A-Z][0-9]{2}'), true) AS bad_code,
           coalesce(region NOT IN ('1.Centro', '2.NEA', '3.NOA1', '4.NOA', '5.NOA2', '6.Cuyo1', '7.Cuyo2',
                                   '8.Patagonia Norte', '9.Patagonia Sur'), true) AS unknown_region,
           coalesce(sexo_nombre NOT IN ('femenino', 'masculino'), true) AS unknown_sex,
           coalesce(age_code NOT BETWEEN 1 AND 7, true) AS unknown_age,
           coalesce(mes_def NOT BETWEEN 1 AND 12, true) AS bad_month,
           pid IS NULL OR pid NOT IN (SELECT prov_id FROM provinces WHERE prov_id IS NOT NULL) AS bad_jurisdiction
    FROM d
)
SELECT 'bad_weight' AS "check", count(*) FILTER (WHERE bad_weight) AS rows,
       coalesce(sum(w) FILTER (WHERE bad_weight), 0) AS deaths FROM f
UNION ALL SELECT 'bad_code', count(*) FILTER (WHERE bad_code), coalesce(sum(w) FILTER (WHERE bad_code), 0) FROM f
UNION ALL SELECT 'unknown_region', count(*) FILTER (WHERE unknown_region),
                 coalesce(sum(w) FILTER (WHERE unknown_region), 0) FROM f
UNION ALL SELECT 'unknown_sex', count(*) FILTER (WHERE unknown_sex), coalesce(sum(w) FILTER (WHERE unknown_sex), 0) FROM f
UNION ALL SELECT 'unknown_age', count(*) FILTER (WHERE unknown_age), coalesce(sum(w) FILTER (WHERE unknown_age), 0) FROM f
UNION ALL SELECT 'bad_month', count(*) FILTER (WHERE bad_month), coalesce(sum(w) FILTER (WHERE bad_month), 0) FROM f
UNION ALL SELECT 'bad_jurisdiction', count(*) FILTER (WHERE bad_jurisdiction),
                 coalesce(sum(w) FILTER (WHERE bad_jurisdiction), 0) FROM f
