SELECT ubigeo_departamento, nombre_departamento, code AS ubigeo_provincia, name AS nombre_provincia
FROM geo_departments
JOIN feed_entries e ON path = 'raw/ubigeos/provincias/' || ubigeo_departamento || '.json'
QUALIFY row_number() OVER (PARTITION BY code ORDER BY ubigeo_departamento, e.posicion) = 1
