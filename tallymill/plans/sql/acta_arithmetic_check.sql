WITH sums AS (
    SELECT id_eleccion, path, sum(votos) FILTER (is_party) AS valid, sum(votos) AS every
    FROM current_lines GROUP BY ALL
)
SELECT id_eleccion, path, regla, data.id AS id_acta, hallado::BIGINT AS hallado, declarado
FROM current_details LEFT JOIN sums USING (id_eleccion, path), LATERAL (
    VALUES ('valid_sum', coalesce(valid, 0), data.totalVotosValidos),
           ('cast_sum', coalesce(every, 0), data.totalVotosEmitidos),
           ('attendance', data.totalVotosEmitidos, data.totalAsistentes),
           ('electors', data.totalVotosEmitidos, data.totalElectoresHabiles)
) rules(regla, hallado, declarado)
WHERE if(regla = 'electors', hallado > declarado, hallado <> declarado)
