-- uses: load_traffic, delivery_summary, sell_through
WITH comparisons(check_name, actual, expected) AS (
    SELECT 'raw_rows', (SELECT count(*) FROM order_sheet), count(*) FROM clean_orders
    UNION ALL SELECT 'deduplication', count(*), (SELECT count(DISTINCT order_id) FROM order_sheet) FROM clean_orders
    UNION ALL SELECT 'recalculation', count(*) FILTER (amount IS DISTINCT FROM unit_price * quantity), 0 FROM clean_orders
    UNION ALL
    SELECT 'traffic_funnel', count(*) FILTER (NOT (exposure >= visitors AND visitors >= carts AND carts >= orders)), 0
    FROM load_traffic HAVING count(*) > 0
    UNION ALL
    SELECT 'traffic_conservation', sum(orders)::BIGINT, (SELECT count(order_ts) FROM clean_orders WHERE channel <> '未知')
    FROM load_traffic HAVING count(*) > 0
    UNION ALL
    SELECT 'shipped_within_ordered', ordered_ids, shipped_ids
    FROM delivery_summary WHERE EXISTS (FROM clean_orders WHERE ship_ts IS NOT NULL)
    UNION ALL
    SELECT 'delivered_within_shipped', shipped_ids, delivered_ids
    FROM delivery_summary WHERE EXISTS (FROM clean_orders WHERE ship_ts IS NOT NULL)
    UNION ALL SELECT 'sell_through', on_sale_skus, sold_skus FROM sell_through WHERE EXISTS (FROM product_master)
)
SELECT *, CASE WHEN check_name = 'sell_through' THEN actual >= expected AND actual > 0
               WHEN check_name = 'raw_rows' OR check_name LIKE '%within%' THEN actual >= expected
               ELSE actual = expected END AS passed
FROM comparisons
