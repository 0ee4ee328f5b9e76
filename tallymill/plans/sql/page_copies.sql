-- Every file whose path names a listing page.
SELECT id_eleccion, worker_id, modified_at,
       regexp_extract(path, '([^/]*)_pagina_\d+\.json$', 1) AS ubigeo_distrito,
       try_cast(regexp_extract(path, '(\d+)\.json$', 1) AS INT) AS pagina,
       json_extract(try_cast(body AS JSON), '$.data') AS page
FROM listing_pages
WHERE regexp_full_match(path, 'raw/actas/listado/[^/]*_pagina_(0|[1-9]\d{0,8})\.json')
