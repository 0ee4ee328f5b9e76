WITH viewed AS (
    SELECT *, min(event_time) FILTER (event = 'VIEW_PRODUCT')
                  OVER (PARTITION BY user_id, product) AS viewed_at
    FROM event_parse WHERE user_id IS NOT NULL AND product IS NOT NULL
), carted AS (
    SELECT *, min(event_time) FILTER (event = 'ADD_CART' AND event_time >= viewed_at)
                  OVER (PARTITION BY user_id, product) AS carted_at
    FROM viewed WHERE viewed_at IS NOT NULL
)
SELECT product, count(DISTINCT user_id) AS viewers,
       count(DISTINCT user_id) FILTER (carted_at IS NOT NULL) AS carters,
       count(DISTINCT user_id) FILTER (event = 'PURCHASE' AND event_time >= carted_at) AS buyers,
       buyers / viewers AS conversion
FROM carted GROUP BY product
