-- Ten ICD-10 codes with most deaths per province over both annual files.
WITH reg AS (
    SELECT jurisdiccion_de_residencia_id AS prov_id, cie10_causa_id AS code, cantidad FROM annual_deaths
    UNION ALL
    SELECT jurisdiccion_de_residencia_id, cie10_causa_id, cantidad FROM annual_deaths_2023
), g AS (
    SELECT prov_id, code, CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS deaths
    FROM reg WHERE prov_id IN (SELECT prov_id FROM provinces) GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY prov_id ORDER BY deaths DESC, code ASC NULLS LAST) AS rnk FROM g
)
SELECT prov_id, CAST(rnk AS INTEGER) AS rank, code, deaths FROM r WHERE rnk <= 10
