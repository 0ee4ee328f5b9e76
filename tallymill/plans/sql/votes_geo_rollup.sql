SELECT *, votos / nullif(sum(votos) OVER (PARTITION BY id_eleccion, nivel, ubigeo), 0) AS cuota
FROM (
    SELECT id_eleccion, nivel, ubigeo, partido, sum(votos)::BIGINT AS votos,
           count(DISTINCT id_acta) AS actas
    FROM listed_lines, LATERAL (
        VALUES ('distrito', ubigeo_distrito), ('provincia', ubigeo_provincia),
               ('departamento', ubigeo_departamento), ('total', '')
    ) places(nivel, ubigeo)
    GROUP BY ALL
)
