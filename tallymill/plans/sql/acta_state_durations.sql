SELECT * EXCLUDE (wait), count(*) AS transiciones, sum(wait)::DOUBLE / count(*) AS media_s,
       quantile_disc(wait, 0.5) AS p50_s, quantile_disc(wait, 0.95) AS p95_s, max(wait) AS max_s
FROM (
    SELECT id_eleccion, data.codigoSolucionTecnologica AS tecnologia, estado,
           lead(estado) OVER (PARTITION BY id_eleccion, path ORDER BY periodo) AS estado_siguiente,
           (epoch_us(hasta) - epoch_us(desde)) // 1000000 AS wait
    FROM acta_state_history JOIN current_details USING (id_eleccion, path)
)
WHERE wait IS NOT NULL GROUP BY ALL
