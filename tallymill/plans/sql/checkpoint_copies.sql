-- Every checkpoint file with the page that it names, if any.
SELECT id_eleccion, worker_id, modified_at,
       regexp_extract(path, '([^/]*)\.json$', 1) AS ubigeo_distrito,
       try_cast(regexp_extract(json_extract(try_cast(body AS JSON), '$.ultima_pagina'), '^\d+$')
                AS INT) AS noted
FROM page_checkpoints WHERE regexp_full_match(path, 'raw/actas/checkpoints/[^/]*\.json')
