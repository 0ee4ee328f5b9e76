WITH pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM event_parse WHERE user_id IS NOT NULL
), visits AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM pauses
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(*) FILTER (event = 'VIEW_PRODUCT') AS views,
       count(*) FILTER (event = 'ADD_CART') AS carts,
       count(*) FILTER (event = 'PURCHASE') AS purchases, count(DISTINCT product) AS products,
       sum(if(event = 'PURCHASE', price, 0))::BIGINT AS revenue
FROM visits GROUP BY user_id, visit
