SELECT launch_id, coalesce(nullif(worker_id, ''), 'worker_chunk_' || codes[1]) AS worker_id,
       codes AS ubigeos_asignados, storage AS storage_mode, flag AS descargar_detalle,
       CASE WHEN storage NOT IN ('local', 'hdfs') THEN 'bad_storage'
            WHEN flag IS NULL THEN 'bad_flag'
            WHEN codes = [] THEN 'no_codes'
            ELSE 'ok' END AS status,
       ARRAY(SELECT ubigeo_departamento FROM geo_departments
             WHERE list_contains(codes, ubigeo_departamento) ORDER BY 1) AS departamentos
FROM (
    SELECT launch_id, worker_id, coalesce(storage_mode, 'local') AS storage,
           [trim(code, $WHITE_SPACE) FOR code IN split(coalesce(ubigeos, ''), ',')] AS items,
           [code FOR code IN items IF code <> ''] AS codes,
           lower(trim(coalesce(descargar_detalle, 'true'), $WHITE_SPACE)) AS word,
           CASE WHEN word IN ('true', '1', 'yes', 'y', 'si', 'sí') THEN true
                WHEN word IN ('false', '0', 'no', 'n') THEN false END AS flag
    FROM worker_launches
)
