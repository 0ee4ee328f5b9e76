SELECT id_eleccion, path, (row_number() OVER in_time)::INT AS periodo, data.id AS id_acta, estado,
       desde, lead(desde) OVER in_time AS hasta
FROM (
    SELECT * FROM timed_steps
    QUALIFY estado IS DISTINCT FROM
        lag(estado) OVER (PARTITION BY id_eleccion, path ORDER BY desde, place)
) JOIN current_details USING (id_eleccion, path)
WINDOW in_time AS (PARTITION BY id_eleccion, path ORDER BY desde, place)
