WITH copies AS (
    SELECT id_eleccion, worker_id, modified_at,
           row_number() OVER (PARTITION BY id_eleccion, path ORDER BY modified_at, worker_id) AS n
    FROM (SELECT * FROM listing_pages UNION ALL BY NAME SELECT * FROM acta_details)
)
SELECT id_eleccion, worker_id, count(*) AS files, min(modified_at) AS started_at,
       max(modified_at) AS ended_at, count(*) FILTER (n > 1) AS redundant,
       count(*) / avg(count(*)) OVER (PARTITION BY id_eleccion) AS relative_load
FROM copies GROUP BY id_eleccion, worker_id
