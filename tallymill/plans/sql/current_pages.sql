-- The newest usable copy of each listing page.
SELECT id_eleccion, ubigeo_distrito, pagina, json_extract(page, '$.content[*]') AS entries,
       try_cast(regexp_extract(json_extract(page, '$.totalPaginas'), '^-?\d+$') AS INT) AS total
FROM page_copies
WHERE json_type(page, '$.content') = 'ARRAY'
QUALIFY row_number() OVER (
    PARTITION BY id_eleccion, ubigeo_distrito, pagina ORDER BY modified_at DESC, worker_id DESC
) = 1
