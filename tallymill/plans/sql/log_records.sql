-- The records of both logs.
SELECT 'shop_event_log' AS source, * FROM shop_event_log
UNION ALL SELECT 'tally_log', * FROM tally_log
