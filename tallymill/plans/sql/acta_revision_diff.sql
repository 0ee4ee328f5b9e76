WITH revisions AS (
    SELECT id_eleccion, path, worker_id, modified_at,
           row_number() OVER (PARTITION BY id_eleccion, path ORDER BY modified_at, worker_id) AS n
    FROM acta_details WHERE data IS NOT NULL
), later AS (
    SELECT id_eleccion, path, n, partido, sum(votos)::BIGINT AS votos
    FROM revisions JOIN landed_lines USING (id_eleccion, path, worker_id) GROUP BY ALL
), earlier AS (
    SELECT * REPLACE (n + 1 AS n) FROM later
)
SELECT id_eleccion, path, n::INT AS revision, partido, earlier.votos AS votos_antes,
       later.votos AS votos_despues,
       coalesce(later.votos, 0) - coalesce(earlier.votos, 0) AS diferencia, worker_id, modified_at
FROM later FULL JOIN earlier USING (id_eleccion, path, n, partido)
JOIN revisions USING (id_eleccion, path, n)
WHERE n > 1 AND earlier.votos IS DISTINCT FROM later.votos
