SELECT id_eleccion,
       coalesce(trim(nombre_departamento, $WHITE_SPACE), 'DESCONOCIDO') AS departamento,
       partido, sum(votos)::BIGINT AS votos, count(*) AS lineas, count(DISTINCT id_acta) AS actas
FROM listed_lines GROUP BY ALL
