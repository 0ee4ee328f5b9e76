SELECT *, hour(event_time)::INT AS event_hour, day(event_time)::INT AS event_day,
       month(event_time)::INT AS event_month, isodow(event_time) > 5 AS weekend
FROM event_parse
