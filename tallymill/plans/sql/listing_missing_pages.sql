SELECT * EXCLUDE (landed),
       [n::INT FOR n IN range(greatest(total_paginas, 1)) IF NOT list_contains(landed, n)]
           AS faltantes,
       faltantes = [] AS completo
FROM (
    SELECT id_eleccion, ubigeo_distrito, max(total) AS total_paginas, count(pagina) AS paginas,
           list(pagina) AS landed
    FROM (SELECT DISTINCT id_eleccion, ubigeo_distrito FROM page_copies)
    LEFT JOIN current_pages USING (id_eleccion, ubigeo_distrito)
    GROUP BY ALL
)
