SELECT source, topic,
       (row_number() OVER (PARTITION BY source, topic ORDER BY partition_no, offset_no))::INT
           AS seq,
       partition_no, offset_no, msg_key, msg_value
FROM log_records QUALIFY seq <= 6
