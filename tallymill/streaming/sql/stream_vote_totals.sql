SELECT id_eleccion, coalesce(trim(data.ubigeoNivel01, $WHITE_SPACE), 'DESCONOCIDO') AS departamento,
       partido, sum(votos)::BIGINT AS votos, count(DISTINCT path) AS actas
FROM current_lines JOIN current_details USING (id_eleccion, path) GROUP BY ALL
