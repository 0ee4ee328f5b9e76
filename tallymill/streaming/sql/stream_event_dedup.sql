SELECT DISTINCT * EXCLUDE (partition_no, offset_no) FROM event_parse
