SELECT topic, partition_no, msg_key, count(*) AS messages,
       count(*) - count(msg_value) AS null_values, min(offset_no) AS first_offset,
       max(offset_no) AS last_offset,
       count(*) / sum(count(*)) OVER (PARTITION BY topic, partition_no) AS partition_share,
       count(*) OVER (PARTITION BY topic, msg_key) AS key_partitions
FROM log_records GROUP BY topic, partition_no, msg_key
