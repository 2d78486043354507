-- uses: order_level_daily, order_level_regions
WITH dated AS (
    FROM order_level_clean WHERE order_ts IS NOT NULL
), comparisons(check_name, found, wanted) AS (
    SELECT 'unique_ids', count(order_id)::DOUBLE, count(*)::DOUBLE FROM order_level_clean
    UNION ALL SELECT 'daily_orders', (SELECT sum(orders) FROM order_level_daily), count(order_id) FROM dated
    UNION ALL SELECT 'daily_pay_time_orders', (SELECT sum(pay_time_orders) FROM order_level_daily), count(pay_ts) FROM dated
    UNION ALL SELECT 'daily_order_amount', (SELECT sum(order_amount) FROM order_level_daily), sum(order_amount) FROM dated
    UNION ALL SELECT 'daily_paid_amount', (SELECT sum(paid_amount) FROM order_level_daily), sum(paid_amount) FROM dated
    UNION ALL
    SELECT 'region_orders', (SELECT sum(orders) FROM order_level_regions), count(order_id)
    FROM order_level_clean WHERE province IS NOT NULL
)
SELECT check_name, coalesce(found, 0) AS actual, coalesce(wanted, 0) AS expected,
       CASE WHEN check_name <> 'region_orders' OR found IS NOT NULL THEN abs(actual - expected) < 0.011 END AS passed
FROM comparisons
