WITH sums AS (
    SELECT id_eleccion, ubigeo_distrito, nombre_distrito, partido, sum(votos)::BIGINT AS votos
    FROM listed_lines WHERE is_party GROUP BY ALL
), ranked AS (
    SELECT id_eleccion, ubigeo_distrito, nombre_distrito, sum(votos)::BIGINT AS total,
           list({'partido': partido, 'votos': votos} ORDER BY votos DESC, partido) AS places
    FROM sums GROUP BY ALL
)
SELECT * EXCLUDE (total, places), places[1].partido AS ganador, places[1].votos AS votos_ganador,
       places[2].partido AS segundo, places[2].votos AS votos_segundo, total AS votos_partidos,
       (votos_ganador - coalesce(votos_segundo, 0)) / total AS margen
FROM ranked WHERE total > 0
