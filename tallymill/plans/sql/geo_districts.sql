SELECT *, length(ubigeo_distrito)::INT AS longitud_ubigeo_distrito,
       coalesce(try_cast(regexp_extract(ubigeo_distrito, '^[+-]?\d+$') AS BIGINT)::VARCHAR,
                ubigeo_distrito) AS id_ubigeo_actas
FROM geo_context
