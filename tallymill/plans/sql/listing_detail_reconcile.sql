SELECT id_eleccion, path,
       CASE WHEN data IS NULL THEN 'only_listing'
            WHEN id_acta IS NULL THEN 'only_detail'
            ELSE 'differs' END AS resultado,
       if(resultado <> 'differs', [], list_where(
           ['codigo_mesa', 'codigo_estado_acta', 'total_electores_habiles', 'total_votos_emitidos',
            'total_votos_validos', 'total_asistentes'],
           [codigo_mesa IS DISTINCT FROM data.codigoMesa,
            codigo_estado_acta IS DISTINCT FROM data.codigoEstadoActa,
            total_electores_habiles IS DISTINCT FROM data.totalElectoresHabiles,
            total_votos_emitidos IS DISTINCT FROM data.totalVotosEmitidos,
            total_votos_validos IS DISTINCT FROM data.totalVotosValidos,
            total_asistentes IS DISTINCT FROM data.totalAsistentes])) AS campos,
       ubigeo_distrito
FROM identified_actas FULL JOIN current_details USING (id_eleccion, path)
WHERE resultado <> 'differs' OR campos <> []
