-- Yearly deaths per province: monthly register against annual register.
WITH m AS (
    SELECT anio_def AS anio, CAST(regexp_extract(jurisdiccion, '[0-9]+') AS INTEGER) AS prov_id,
           coalesce(sum(cantidad), 0) AS t
    FROM monthly_deaths GROUP BY ALL
), a AS (
    SELECT anio, jurisdiccion_de_residencia_id AS prov_id, coalesce(sum(cantidad), 0) AS t
    FROM annual_deaths GROUP BY ALL
), grid AS (
    SELECT CAST(y AS INTEGER) AS anio, prov_id FROM provinces, range(2015, 2023) r(y)
)
SELECT g.anio, g.prov_id, CAST(coalesce(m.t, 0) AS BIGINT) AS monthly_total,
       CAST(coalesce(a.t, 0) AS BIGINT) AS annual_total,
       CAST(coalesce(m.t, 0) - coalesce(a.t, 0) AS BIGINT) AS difference,
       CASE WHEN coalesce(a.t, 0) <> 0 THEN (coalesce(m.t, 0) - coalesce(a.t, 0)) / coalesce(a.t, 0) END AS rel_difference
FROM grid g LEFT JOIN m ON g.anio = m.anio AND g.prov_id = m.prov_id
            LEFT JOIN a ON g.anio = a.anio AND g.prov_id = a.prov_id
