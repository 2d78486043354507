-- uses: headline_kpis, traffic_funnel, ship_lag_summary, delivery_summary, sell_through, repurchase_summary
SELECT metric, metric_value, metric_value IS NOT NULL AS available, definition
FROM (VALUES
    ('gmv', (SELECT gmv::DOUBLE FROM headline_kpis),
     'Unit price times quantity, summed over valid orders.'),
    ('orders', (SELECT orders::DOUBLE FROM headline_kpis),
     'Valid orders that have an order id.'),
    ('aov', (SELECT aov::DOUBLE FROM headline_kpis),
     'Average order value: GMV per valid order.'),
    ('customers', (SELECT customers::DOUBLE FROM headline_kpis),
     'Distinct known buyers of valid orders.'),
    ('items_per_order', (SELECT items_per_order::DOUBLE FROM headline_kpis),
     'Units per valid order.'),
    ('order_rate', (SELECT order_rate::DOUBLE FROM traffic_funnel),
     'Orders per visitor, both as the channels report them in the traffic table.'),
    ('late_rate', (SELECT late_rate::DOUBLE FROM ship_lag_summary),
     'Share of shipped orders, of any status, that took more whole days to ship than promised.'),
    ('overdue_rate', (SELECT overdue_rate::DOUBLE FROM delivery_summary),
     'Share of delivered orders, of any status, that were more whole days in transit than promised.'),
    ('sell_through_rate', (SELECT sell_through_rate::DOUBLE FROM sell_through),
     'Share of the products on sale in the product list that occur in a valid order.'),
    ('repeat_rate', (SELECT repeat_rate::DOUBLE FROM repurchase_summary),
     'Share of known buyers with two or more valid orders.')
) metrics(metric, metric_value, definition)
