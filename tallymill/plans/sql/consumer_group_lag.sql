WITH readings AS (
    SELECT group_id, topic, partition_no FROM group_positions
    UNION SELECT group_id, topic, r.partition_no
    FROM group_positions JOIN log_records r USING (topic)
)
SELECT group_id, topic, partition_no, current_offset, max(offset_no) + 1 AS log_end_offset,
       max(offset_no) + 1 - current_offset AS offset_lag,
       count(offset_no) FILTER (current_offset IS NULL OR offset_no >= current_offset) AS unread
FROM readings
LEFT JOIN group_positions USING (group_id, topic, partition_no)
LEFT JOIN log_records USING (topic, partition_no)
GROUP BY group_id, topic, partition_no, current_offset
