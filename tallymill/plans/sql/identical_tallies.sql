WITH sums AS (
    SELECT id_eleccion, path, partido, sum(votos) AS votos FROM current_lines GROUP BY ALL
), tallies AS (
    SELECT id_eleccion, path, list((partido, votos) ORDER BY partido) AS tally, sum(votos) AS total
    FROM sums WHERE votos <> 0 GROUP BY ALL
)
SELECT id_eleccion, path, min(path) OVER same AS grupo, count(*) OVER same AS actas,
       total::BIGINT AS votos
FROM tallies
WINDOW same AS (PARTITION BY id_eleccion, tally)
QUALIFY actas > 1
