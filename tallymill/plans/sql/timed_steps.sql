-- The steps of each acta's timeline that have a state and a valid local time.
SELECT id_eleccion, path, place, step.codigoEstadoActa AS estado,
       try_cast(step.fechaRegistro AS TIMESTAMP) AS desde
FROM current_details, unnest(data.lineaTiempo) WITH ORDINALITY steps(step, place)
WHERE estado IS NOT NULL AND desde IS NOT NULL AND regexp_full_match(
    step.fechaRegistro, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d{1,9})?)?')
