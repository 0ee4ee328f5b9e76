SELECT topic, partition_no, offset_no, event, product, event_time,
       row_number() OVER (PARTITION BY event ORDER BY event_time, topic, partition_no, offset_no)
           AS event_total,
       if(event = 'VIEW_PRODUCT', row_number() OVER (
           PARTITION BY event, product ORDER BY event_time, topic, partition_no, offset_no
       ), NULL) AS product_views
FROM event_parse
