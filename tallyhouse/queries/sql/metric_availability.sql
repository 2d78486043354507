-- uses: valid_orders, load_traffic
SELECT topic, n AS support_rows, n > 0 AS available, CASE WHEN n = 0 THEN why END AS reason
FROM (VALUES
    ('traffic', (SELECT count(*) FROM load_traffic), 'No traffic table with a readable day was supplied.'),
    ('catalog', (SELECT count(*) FROM product_master), 'No product list was supplied.'),
    ('monthly', (SELECT count(order_ts) FROM valid_orders), 'No valid order has a readable order time.'),
    ('category', (SELECT count(*) FROM valid_orders WHERE category <> '未知'), 'No valid order has a known category.'),
    ('region', (SELECT count(*) FROM valid_orders WHERE province <> '未知'), 'No valid order has a known province.'),
    ('customers', (SELECT count(*) FROM valid_orders WHERE user_id <> '未知'), 'No valid order has a known buyer.'),
    ('rfm', (SELECT count(order_ts) FROM valid_orders WHERE user_id <> '未知'),
     'No valid order has both a known buyer and a readable order time.'),
    ('fulfilment', (SELECT count(ship_ts) FROM clean_orders), 'No order has a readable shipping time.'),
    ('refund_reasons', (SELECT count(refund_reason) FROM clean_orders WHERE status = '已退款'),
     'No refunded order gives a reason.')
) topics(topic, n, why)
