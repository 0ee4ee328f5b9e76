SELECT topic, partition_no, offset_no, user_id, event, product, category, city, price, event_time
FROM judged_messages WHERE reason IS NULL
