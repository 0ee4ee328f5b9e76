SELECT id_eleccion, worker_id, ubigeo_distrito,
       coalesce(max(noted), max_by(pagina, (modified_at, pagina)), 0) AS pagina,
       CASE WHEN count(noted) > 0 THEN 'checkpoint'
            WHEN count(pagina) > 0 THEN 'pages'
            ELSE 'start' END AS origen
FROM (SELECT * FROM checkpoint_copies UNION ALL BY NAME SELECT * FROM page_copies)
GROUP BY id_eleccion, worker_id, ubigeo_distrito
