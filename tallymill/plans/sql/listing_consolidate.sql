SELECT id_eleccion, ubigeo_distrito,
       coalesce(try_cast(regexp_extract(ubigeo_distrito, '^[+-]?\d+$') AS BIGINT)::VARCHAR,
                ubigeo_distrito) AS id_ubigeo_actas,
       count(*) AS paginas, sum(len(entries))::BIGINT AS total_actas_descargadas,
       flatten(list([try_cast(regexp_extract(json_extract(entry, 'id'), '^-?\d+$') AS BIGINT)
                     FOR entry IN entries] ORDER BY pagina)) AS ids
FROM current_pages GROUP BY id_eleccion, ubigeo_distrito
