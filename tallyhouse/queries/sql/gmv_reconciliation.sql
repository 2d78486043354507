-- uses: headline_kpis, channel_gmv, monthly_gmv, category_gmv, region_gmv
WITH roll_ups AS (
    SELECT 'price_times_quantity' AS check_name, coalesce(sum(unit_price * quantity), 0) AS actual FROM valid_orders
    UNION ALL SELECT 'channel', coalesce(sum(gmv), 0) FROM channel_gmv
    UNION ALL
    SELECT 'month', coalesce(sum(gmv), 0) + (SELECT coalesce(sum(amount), 0) FROM valid_orders WHERE order_ts IS NULL)
    FROM monthly_gmv
    UNION ALL SELECT 'category', sum(gmv) FROM category_gmv HAVING count(*) > 0
    UNION ALL SELECT 'region', sum(gmv) FROM region_gmv HAVING count(*) > 0
), comparisons AS (
    SELECT *, (SELECT gmv FROM headline_kpis) AS expected FROM roll_ups
    UNION ALL
    SELECT 'refund_cancel_split', coalesce(sum(if(status = '已退款', abs(amount), amount)), 0), coalesce(sum(abs(amount)), 0)
    FROM clean_orders
)
SELECT *, round(abs(actual - expected), 4) <= 0.01 AS passed FROM comparisons
