-- One row per stratum and cause of the monthly register, deaths summed.
SELECT region, jurisdiccion, anio_def, mes_def, sexo_nombre, grupo_etario, grupo_causa_defuncion_CIE10,
       cod_causa_muerte_CIE10, CAST(sum(cantidad) AS BIGINT) AS cantidad
FROM monthly_deaths GROUP BY ALL
