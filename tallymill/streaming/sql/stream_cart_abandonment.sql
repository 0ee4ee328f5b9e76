WITH taken AS (
    SELECT * FROM event_parse WHERE user_id IS NOT NULL AND product IS NOT NULL
)
SELECT topic, partition_no, offset_no, user_id, product, price, event_time,
       if((SELECT max(event_time) FROM taken) > event_time + INTERVAL 1 HOUR, 'abandoned', 'open')
           AS status
FROM taken cart
WHERE event = 'ADD_CART' AND NOT EXISTS (
    SELECT 1 FROM taken
    WHERE event = 'PURCHASE' AND user_id = cart.user_id AND product = cart.product
      AND event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 1 HOUR
)
