SELECT ubigeo_departamento AS ubigeo, d.nombre_departamento AS nombre,
       count(DISTINCT ubigeo_provincia) AS provincias, count(ubigeo_distrito) AS peso,
       (row_number() OVER (ORDER BY count(ubigeo_distrito) DESC, posicion))::INT AS orden
FROM geo_departments d
LEFT JOIN geo_provinces USING (ubigeo_departamento)
LEFT JOIN geo_context USING (ubigeo_departamento, ubigeo_provincia)
GROUP BY ubigeo_departamento, d.nombre_departamento, posicion
