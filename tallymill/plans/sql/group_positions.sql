-- Each group's latest commit in a partition.
SELECT group_id, topic, partition_no,
       max_by(committed_offset, (committed_at, committed_offset)) AS current_offset
FROM group_commits WHERE committed_offset IS NOT NULL GROUP BY ALL
