SELECT id_eleccion, id_acta, data.codigoMesa AS codigo_mesa,
       data.descripcionMesa AS descripcion_mesa, data.ubigeoNivel01 AS departamento,
       data.ubigeoNivel02 AS provincia, data.ubigeoNivel03 AS distrito,
       data.centroPoblado AS centro_poblado, data.nombreLocalVotacion AS nombre_local_votacion,
       data.totalElectoresHabiles AS total_electores_habiles,
       data.totalVotosEmitidos AS total_votos_emitidos,
       data.totalVotosValidos AS total_votos_validos, data.totalAsistentes AS total_asistentes,
       data.porcentajeParticipacionCiudadana AS porcentaje_participacion_ciudadana,
       data.estadoActa AS estado_acta, data.estadoComputo AS estado_computo,
       data.codigoEstadoActa AS codigo_estado_acta,
       data.descripcionEstadoActa AS descripcion_estado_acta,
       data.estadoActaResolucion AS estado_acta_resolucion,
       data.estadoDescripcionActaResolucion AS estado_descripcion_acta_resolucion,
       data.descripcionSubEstadoActa AS descripcion_sub_estado_acta,
       coalesce(len(data.detalle), 0)::INT AS cantidad_detalle_votos,
       coalesce(len(data.lineaTiempo), 0)::INT AS cantidad_linea_tiempo,
       coalesce(len(data.archivos), 0)::INT AS cantidad_archivos,
       data.codigoSolucionTecnologica AS codigo_solucion_tecnologica,
       data.descripcionSolucionTecnologica AS descripcion_solucion_tecnologica,
       * EXCLUDE (id_eleccion, id_acta, data)
FROM detailed_actas
