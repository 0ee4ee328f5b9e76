SELECT grouping(city, category, weekend)::INT AS rolled_up, city, category, weekend,
       count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(price)::BIGINT AS revenue
FROM (SELECT *, isodow(event_time) > 5 AS weekend FROM event_parse WHERE event = 'PURCHASE')
GROUP BY CUBE (city, category, weekend) HAVING count(*) > 0
