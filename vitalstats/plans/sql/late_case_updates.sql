-- Update rows older than the version the merge keeps for their case.
WITH u AS (SELECT DISTINCT id_evento_caso, ultima_actualizacion FROM case_updates),
kept AS (
    SELECT id_evento_caso, max(ultima_actualizacion) AS kept_at FROM (
        SELECT id_evento_caso, ultima_actualizacion FROM covid_cases
        UNION ALL SELECT id_evento_caso, ultima_actualizacion FROM case_updates) GROUP BY ALL
)
SELECT u.id_evento_caso, u.ultima_actualizacion AS updated_at, k.kept_at,
       CAST(date_diff('second', u.ultima_actualizacion, k.kept_at) AS BIGINT) AS lag_seconds
FROM u JOIN kept k USING (id_evento_caso) WHERE u.ultima_actualizacion < k.kept_at
