-- Each district with its province and department.
SELECT p.*, code AS ubigeo_distrito, name AS nombre_distrito
FROM geo_provinces p
JOIN feed_entries ON path = 'raw/ubigeos/distritos/' || ubigeo_provincia || '.json'
QUALIFY row_number() OVER (PARTITION BY code ORDER BY ubigeo_provincia, posicion) = 1
