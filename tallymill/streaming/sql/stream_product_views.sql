SELECT product, count(*) AS views, max(event_time) AS last_viewed_at
FROM event_parse WHERE event = 'VIEW_PRODUCT' GROUP BY product
