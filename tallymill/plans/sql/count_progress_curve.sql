WITH counted AS (
    SELECT id_eleccion, path, date_trunc('hour', max(desde)) AS hora
    FROM timed_steps JOIN current_details USING (id_eleccion, path)
    WHERE estado = 'C' AND data.codigoEstadoActa = 'C' GROUP BY ALL
), hourly AS (
    SELECT id_eleccion, hora, partido, sum(votos) AS total
    FROM counted JOIN current_lines USING (id_eleccion, path) WHERE is_party GROUP BY ALL
), curve AS (
    SELECT id_eleccion, hora, partido, coalesce(total, 0)::BIGINT AS votos,
           (sum(votos) OVER (PARTITION BY id_eleccion, partido ORDER BY hora))::BIGINT
               AS votos_acumulados
    FROM (SELECT DISTINCT id_eleccion, hora FROM hourly)
    JOIN (SELECT DISTINCT id_eleccion, partido FROM hourly) USING (id_eleccion)
    LEFT JOIN hourly USING (id_eleccion, hora, partido)
)
SELECT *, votos_acumulados / nullif(sum(votos_acumulados) OVER (PARTITION BY id_eleccion, hora), 0)
              AS cuota_acumulada
FROM curve
