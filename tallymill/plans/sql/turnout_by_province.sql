SELECT *, asistentes / nullif(electores, 0) AS participacion,
       sum(asistentes) OVER department / nullif(sum(electores) OVER department, 0)
           AS participacion_departamento
FROM (
    SELECT id_eleccion, ubigeo_provincia, ubigeo_departamento, nombre_provincia, count(*) AS actas,
           count(*) FILTER (measurable) AS actas_medibles,
           sum(if(measurable, total_electores_habiles, 0))::BIGINT AS electores,
           sum(if(measurable, total_asistentes, 0))::BIGINT AS asistentes
    FROM (SELECT *, total_electores_habiles > 0 AND total_asistentes IS NOT NULL AS measurable
          FROM acta_summary)
    GROUP BY ALL
)
WINDOW department AS (PARTITION BY id_eleccion, ubigeo_departamento)
