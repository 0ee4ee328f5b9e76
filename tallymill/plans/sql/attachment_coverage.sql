SELECT id_eleccion, ubigeo_departamento, count(*) AS actas, sum(len(kinds))::BIGINT AS archivos,
       count(*) FILTER (list_contains(kinds, '1')) AS con_escrutinio,
       count(*) FILTER (list_contains(kinds, '2')) AS con_instalacion,
       count(*) FILTER (len(kinds) = 0) AS sin_archivos,
       coalesce(sum(data.totalVotosEmitidos) FILTER (NOT list_contains(kinds, '1')), 0)::BIGINT
           AS votos_sin_respaldo
FROM (SELECT *, coalesce([scan.tipo FOR scan IN data.archivos], []) AS kinds FROM detailed_actas)
GROUP BY ALL
