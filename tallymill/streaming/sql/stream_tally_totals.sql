SELECT topic, msg_key, count(*) AS mesas, sum(latest)::BIGINT AS votos,
       sum(reports)::BIGINT AS reportes
FROM (
    SELECT topic, msg_key, mesa, max_by(votos, (appended_at, partition_no, offset_no)) AS latest,
           count(*) AS reports
    FROM read_tallies WHERE mesa IS NOT NULL AND votos IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
