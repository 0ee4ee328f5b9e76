SELECT id_eleccion, id_acta, ubigeo_departamento, ubigeo_distrito, codigo_mesa,
       count(worker_id) AS copias, if(count(worker_id) = 0, 'absent', 'no_data') AS motivo
FROM identified_actas LEFT JOIN acta_details USING (id_eleccion, path)
GROUP BY ALL HAVING count(data) = 0
