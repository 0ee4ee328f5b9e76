SELECT city, (row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, product))::INT AS place,
       product, count(*) AS views, count(*) / sum(count(*)) OVER (PARTITION BY city) AS city_share
FROM event_parse WHERE event = 'VIEW_PRODUCT' AND product IS NOT NULL
GROUP BY city, product QUALIFY place <= 5
