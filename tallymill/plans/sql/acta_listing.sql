WITH entries AS (
    SELECT id_eleccion, d.*, pagina, (generate_subscripts(entries, 1) - 1)::INT AS posicion,
           unnest(entries) AS entry
    FROM current_pages JOIN geo_context d USING (ubigeo_distrito)
), with_integers AS (
    SELECT *, [try_cast(regexp_extract(member, '^-?\d+$') AS BIGINT) FOR member IN json_extract(
        entry, ['id', 'idMesa', 'idUbigeoEleccion', 'idAmbitoGeografico', 'idUbigeo',
                'totalElectoresHabiles', 'totalVotosEmitidos', 'totalVotosValidos',
                'totalAsistentes'])] AS integers
    FROM entries
)
SELECT * EXCLUDE (entry, integers), integers[1] AS id_acta, integers[2] AS id_mesa,
       entry ->> 'codigoMesa' AS codigo_mesa, entry ->> 'numeroCopia' AS numero_copia,
       integers[3] AS id_ubigeo_eleccion, try_cast(integers[4] AS INT) AS id_ambito_geografico,
       integers[5] AS id_ubigeo, entry ->> 'centroPoblado' AS centro_poblado,
       entry ->> 'nombreLocalVotacion' AS nombre_local_votacion,
       entry ->> 'codigoLocalVotacion' AS codigo_local_votacion,
       integers[6] AS total_electores_habiles, integers[7] AS total_votos_emitidos,
       integers[8] AS total_votos_validos, integers[9] AS total_asistentes,
       try_cast(regexp_extract(json_extract(entry, 'porcentajeParticipacionCiudadana'), '^-?\d.*')
                AS DOUBLE) AS porcentaje_participacion_ciudadana,
       entry ->> 'estadoActa' AS estado_acta, entry ->> 'estadoComputo' AS estado_computo,
       entry ->> 'codigoEstadoActa' AS codigo_estado_acta,
       entry ->> 'descripcionEstadoActa' AS descripcion_estado_acta
FROM with_integers
QUALIFY id_acta IS NULL OR row_number() OVER (
    PARTITION BY id_eleccion, id_acta ORDER BY pagina DESC, ubigeo_distrito DESC, posicion DESC
) = 1
