WITH turnouts AS (
    SELECT id_eleccion, id_acta, ubigeo_distrito,
           10000 * total_asistentes // total_electores_habiles AS participacion_pb,
           quantile_disc(participacion_pb, 0.5) OVER (PARTITION BY id_eleccion, ubigeo_distrito)
               AS mediana_pb
    FROM acta_summary WHERE total_electores_habiles > 0 AND total_asistentes >= 0
)
SELECT *, quantile_disc(abs(participacion_pb - mediana_pb), 0.5) OVER district AS desviacion_pb
FROM turnouts
WINDOW district AS (PARTITION BY id_eleccion, ubigeo_distrito)
QUALIFY count(*) OVER district >= 10 AND desviacion_pb > 0
    AND abs(participacion_pb - mediana_pb) > 5 * desviacion_pb
