SELECT id_eleccion, id_acta, (place - 1)::INT AS indice, data.codigoMesa AS codigo_mesa,
       item.codigoEstadoActa AS codigo_estado_acta,
       item.descripcionEstadoActa AS descripcion_estado_acta,
       item.descripcionEstadoActaResolucion AS descripcion_estado_acta_resolucion,
       item.fechaRegistro AS fecha_registro, a.* EXCLUDE (id_eleccion, id_acta, data)
FROM detailed_actas a, unnest(data.lineaTiempo) WITH ORDINALITY items(item, place)
