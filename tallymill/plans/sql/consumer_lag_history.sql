WITH moments AS (
    SELECT group_id, c.topic, c.partition_no, committed_at,
           max(committed_offset) AS committed_offset, max(offset_no) + 1 AS log_end_offset
    FROM group_commits c
    LEFT JOIN log_records r
        ON r.topic = c.topic AND r.partition_no = c.partition_no AND appended_at <= committed_at
    WHERE committed_offset IS NOT NULL GROUP BY ALL
)
SELECT *, log_end_offset - committed_offset AS offset_lag,
       coalesce(committed_offset < lag(committed_offset) OVER (
           PARTITION BY group_id, topic, partition_no ORDER BY committed_at), false) AS rewound
FROM moments
