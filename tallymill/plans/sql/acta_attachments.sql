SELECT id_eleccion, id_acta, (place - 1)::INT AS indice, data.codigoMesa AS codigo_mesa,
       item.id AS id_archivo, item.tipo, item.nombre, item.descripcion,
       item.daudFechaCreacion AS fecha_creacion, a.* EXCLUDE (id_eleccion, id_acta, data)
FROM detailed_actas a, unnest(data.archivos) WITH ORDINALITY items(item, place)
