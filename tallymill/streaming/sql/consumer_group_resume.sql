SELECT group_id, topic, partition_no, current_offset AS resumed_from,
       min(offset_no) AS first_offset, max(offset_no) + 1 AS new_offset, count(*) AS delivered
FROM tally_log
JOIN (SELECT DISTINCT group_id, topic FROM group_positions) USING (topic)
LEFT JOIN group_positions USING (group_id, topic, partition_no)
WHERE current_offset IS NULL OR offset_no >= current_offset
GROUP BY ALL
