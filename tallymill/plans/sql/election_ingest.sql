WITH places AS (
    SELECT ubigeo_departamento, 'province' AS kind FROM geo_provinces
    UNION ALL SELECT ubigeo_departamento, 'district' FROM geo_context
    UNION ALL SELECT ubigeo_departamento, 'place' FROM geo_polling_places
), runs AS (
    SELECT * FROM worker_assignments, (SELECT DISTINCT id_eleccion FROM listing_pages)
    WHERE status = 'ok'
)
SELECT id_eleccion, launch_id, worker_id, storage_mode, ubigeos_asignados,
       len(departamentos) AS departamentos, geo.*, actas.*
FROM runs r, LATERAL (
    SELECT count(*) FILTER (kind = 'province') AS provincias,
           count(*) FILTER (kind = 'district') AS distritos,
           count(*) FILTER (kind = 'place') AS locales
    FROM places WHERE list_contains(r.departamentos, ubigeo_departamento)
) geo, LATERAL (
    SELECT count(*) AS actas_listado, count(s.id_acta) * descargar_detalle::INT AS actas_detalle,
           coalesce(sum(cantidad_detalle_votos * descargar_detalle::INT), 0)::BIGINT
               AS votos_detalle,
           coalesce(sum(cantidad_linea_tiempo * descargar_detalle::INT), 0)::BIGINT
               AS lineas_tiempo,
           coalesce(sum(cantidad_archivos * descargar_detalle::INT), 0)::BIGINT AS archivos_acta,
           (count(l.id_acta) - count(s.id_acta)) * descargar_detalle::INT AS errores_detalle
    FROM acta_listing l LEFT JOIN acta_summary s USING (id_eleccion, id_acta)
    WHERE l.id_eleccion = r.id_eleccion AND list_contains(r.departamentos, l.ubigeo_departamento)
) actas
