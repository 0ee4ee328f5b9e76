-- The party and the votes of every line of every landed copy.
SELECT id_eleccion, path, worker_id, coalesce(item.nagrupacionPolitica <> '', false) AS is_party,
       coalesce(nullif(item.nagrupacionPolitica, ''), trim(item.descripcion, $WHITE_SPACE),
                'VOTOS BLANCOS/NULOS') AS partido,
       coalesce(try_cast(regexp_extract(trim(item.nvotos, $WHITE_SPACE), '^[+-]?\d+$') AS BIGINT),
                0) AS votos
FROM (SELECT id_eleccion, path, worker_id, unnest(data.detalle) AS item FROM acta_details)
