SELECT d.*, entry ->> '$.codigoLocalVotacion' AS codigo_local_votacion,
       entry ->> '$.nombreLocalVotacion' AS nombre_local_votacion
FROM geo_context d
JOIN feed_entries ON path = 'raw/locales/' || ubigeo_distrito || '.json'
QUALIFY row_number() OVER (PARTITION BY path, codigo_local_votacion ORDER BY posicion) = 1
