WITH stored AS (
    SELECT id_eleccion, ubigeo_distrito, max_by(noted, (modified_at, worker_id)) AS pagina_anterior
    FROM checkpoint_copies WHERE noted IS NOT NULL GROUP BY ALL
), unbroken AS (
    SELECT id_eleccion, ubigeo_distrito, pagina FROM current_pages
    QUALIFY row_number() OVER (PARTITION BY id_eleccion, ubigeo_distrito ORDER BY pagina) > pagina
)
SELECT id_eleccion, ubigeo_distrito, pagina_anterior,
       coalesce(max(pagina), pagina_anterior) AS ultima_pagina,
       CASE WHEN pagina_anterior IS NULL THEN 'inserted'
            WHEN max(pagina) <> pagina_anterior THEN 'updated'
            ELSE 'unchanged' END AS accion
FROM stored FULL JOIN unbroken USING (id_eleccion, ubigeo_distrito)
GROUP BY id_eleccion, ubigeo_distrito, pagina_anterior
