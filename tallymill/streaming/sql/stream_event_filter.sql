SELECT * FROM event_parse WHERE event IN ('PURCHASE', 'ADD_CART')
