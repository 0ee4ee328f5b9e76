SELECT id_eleccion, id_acta, (place - 1)::INT AS indice, data.codigoMesa AS codigo_mesa,
       item.descripcion, item.estado, item.grafico, item.cargo, item.sexo,
       item.totalCandidatos AS total_candidatos, item.nvotos,
       item.nagrupacionPolitica AS nagrupacion_politica,
       item.nporcentajeVotosValidos AS nporcentaje_votos_validos,
       item.nporcentajeVotosEmitidos AS nporcentaje_votos_emitidos, item.ccodigo, item.nposicion,
       item.candidato[1].apellidoPaterno AS candidato_apellido_paterno,
       item.candidato[1].apellidoMaterno AS candidato_apellido_materno,
       item.candidato[1].nombres AS candidato_nombres,
       item.candidato[1].cdocumentoIdentidad AS candidato_documento,
       a.* EXCLUDE (id_eleccion, id_acta, data)
FROM detailed_actas a, unnest(data.detalle) WITH ORDINALITY items(item, place)
