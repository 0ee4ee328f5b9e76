WITH board AS (
    SELECT id_eleccion, ubigeo_departamento, nombre_departamento, count(*) AS distritos
    FROM geo_context, (SELECT DISTINCT id_eleccion FROM listing_pages) GROUP BY ALL
)
SELECT *, contabilizadas / nullif(actas, 0) AS avance
FROM (
    SELECT board.*, count(DISTINCT ubigeo_distrito) AS distritos_con_actas, count(pagina) AS actas,
           count(*) FILTER (codigo_estado_acta = 'C') AS contabilizadas,
           count(*) FILTER (codigo_estado_acta = 'O') AS observadas,
           count(*) FILTER (codigo_estado_acta = 'P') AS pendientes,
           count(pagina) FILTER (coalesce(codigo_estado_acta, '') NOT IN ('C', 'O', 'P')) AS otras,
           coalesce(sum(if(codigo_estado_acta = 'C', 0, total_electores_habiles)), 0)::BIGINT
               AS electores_por_contar
    FROM board LEFT JOIN acta_listing USING (id_eleccion, ubigeo_departamento)
    GROUP BY ALL
)
