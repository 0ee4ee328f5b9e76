SELECT topic, partition_no, offset_no, appended_at, reason, msg_value
FROM judged_messages WHERE reason IS NOT NULL
