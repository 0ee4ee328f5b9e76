-- The first entry of each department code.
SELECT code AS ubigeo_departamento, name AS nombre_departamento, posicion
FROM feed_entries
WHERE path = 'raw/ubigeos/departamentos/departamentos.json'
QUALIFY row_number() OVER (PARTITION BY code ORDER BY posicion) = 1
