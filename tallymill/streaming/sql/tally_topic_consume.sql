SELECT topic, partition_no, offset_no, msg_key, msg_value,
       format('Partition:{} | Offset:{} | {} | {}', partition_no, offset_no,
              coalesce(msg_key, 'null'), coalesce(msg_value, 'null')) AS line, mesa, votos
FROM read_tallies
