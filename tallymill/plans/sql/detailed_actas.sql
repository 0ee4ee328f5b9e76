-- The listed actas that have a detail.
SELECT id_eleccion, id_acta, data, ubigeo_departamento, nombre_departamento, ubigeo_provincia,
       nombre_provincia, ubigeo_distrito, nombre_distrito
FROM identified_actas JOIN current_details USING (id_eleccion, path)
