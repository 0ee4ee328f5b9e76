-- Every record of the shop's topic with its event, or with the reason why it has none.
WITH decoded AS (
    SELECT *, try_cast(msg_value AS JSON) AS message, message ->> '$.user' AS user_id,
           message ->> '$.event' AS event, message ->> '$.product' AS product,
           message ->> '$.category' AS category, message ->> '$.city' AS city,
           coalesce(message ->> '$.price', '0') AS amount,
           if(json_type(message, '$.price') = 'DOUBLE',
              try_cast(trunc(try_cast(amount AS DOUBLE)) AS INT),
              try_cast(regexp_extract(trim(amount, $WHITE_SPACE), '^[+-]?\d+$') AS INT)) AS price,
           try_cast(regexp_extract(message ->> '$.timestamp',
               '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d{1,9})?)?$') AS TIMESTAMP)
               AS event_time
    FROM shop_event_log
)
SELECT *, CASE WHEN message IS NULL THEN 'bad_json'
               WHEN json_type(message) <> 'OBJECT' THEN 'not_object'
               WHEN event IS NULL THEN 'no_event'
               WHEN price IS NULL THEN 'bad_price'
               WHEN event_time IS NULL THEN 'bad_time' END AS reason
FROM decoded
