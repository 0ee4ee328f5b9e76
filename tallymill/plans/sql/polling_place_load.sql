SELECT id_eleccion, ubigeo_distrito, codigo_local_votacion, max(name) AS nombre_local_votacion,
       CASE WHEN count(known) = 0 THEN 'unknown_place'
            WHEN count(pagina) = 0 THEN 'no_actas'
            ELSE 'matched' END AS situacion,
       count(pagina) AS actas, count(DISTINCT codigo_mesa) AS mesas,
       coalesce(sum(total_electores_habiles), 0)::BIGINT AS electores
FROM (
    SELECT * FROM acta_listing
    UNION ALL BY NAME
    SELECT DISTINCT id_eleccion, ubigeo_distrito, p.codigo_local_votacion,
           p.nombre_local_votacion AS name, true AS known
    FROM acta_listing JOIN geo_polling_places p USING (ubigeo_distrito)
)
GROUP BY ALL
