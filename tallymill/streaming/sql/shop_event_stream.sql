WITH shown AS (
    SELECT *, coalesce(product, 'null') AS label,
           concat_ws(' | ', event, label, coalesce(user_id, 'null')) AS summary
    FROM stream_event_enrich
), emitted(sink, subject) AS (
    SELECT 'RECIBIDO', summary FROM shown
    UNION ALL SELECT 'FILTRADO', summary FROM shown WHERE event IN ('PURCHASE', 'ADD_CART')
    UNION ALL SELECT 'TRANSFORMADO', format('{} | hora={} dia={} mes={} finDeSemana={}',
                                            event, event_hour, event_day, event_month, weekend)
    FROM shown
    UNION ALL SELECT 'CONTEO_EVENTOS', event || ' = ' || row_number() OVER (PARTITION BY event)
    FROM shown
    UNION ALL SELECT 'PRODUCTO_ACTIVO',
        label || ' = ' || row_number() OVER (PARTITION BY product) || ' visualizaciones'
    FROM shown WHERE event = 'VIEW_PRODUCT'
)
SELECT sink || ' | ' || subject AS line, sink, count(*) AS times FROM emitted GROUP BY ALL
