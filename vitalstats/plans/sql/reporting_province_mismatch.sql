-- Confirmed cases reported by a province other than the province of residence.
SELECT residencia_provincia_id, carga_provincia_id, count(*) AS cases
FROM (SELECT DISTINCT id_evento_caso, residencia_provincia_id, carga_provincia_id FROM covid_cases
      WHERE clasificacion_resumen = 'Confirmado' AND residencia_provincia_id <> carga_provincia_id)
GROUP BY ALL
