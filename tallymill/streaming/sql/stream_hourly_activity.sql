SELECT hour_start, city, event, count(*) FILTER (NOT is_late) AS on_time,
       sum(if(is_late, 0, price))::BIGINT AS amount, count(*) FILTER (is_late) AS late
FROM (
    SELECT city, event, price, date_trunc('hour', event_time) AS hour_start,
           appended_at > hour_start + INTERVAL 2 HOURS AS is_late
    FROM judged_messages WHERE reason IS NULL
)
GROUP BY ALL
