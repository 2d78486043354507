-- uses: upload_clean_lines, load_traffic
WITH views(view_name, open) AS (
    VALUES ('everything', true), ('second_half', false)
), lines AS (
    SELECT *, floor((epoch(ship_ts) - epoch(order_ts)) / 86400) AS ship_lag,
           floor((epoch(delivered_ts) - epoch(ship_ts)) / 86400) AS delivery_lag
    FROM views LEFT JOIN upload_clean_lines
      ON open OR (channel IN ('雀屿购', '萤汀直播', '未知')
                  AND (order_ts::DATE BETWEEN '2024-07-01' AND '2024-12-31') IS NOT FALSE)
), figures AS (
    SELECT view_name, count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (is_valid) AS valid_orders,
           coalesce(sum(amount) FILTER (is_valid), 0) AS gmv, coalesce(sum(quantity) FILTER (is_valid), 0) AS quantity,
           gmv / nullif(valid_orders, 0) AS aov, count(DISTINCT order_id) FILTER (status = '已退款') AS refund_orders,
           coalesce(sum(abs(amount)) FILTER (status = '已退款'), 0) AS refund_amount,
           refund_orders / nullif(count(DISTINCT order_id), 0) AS refund_rate,
           count(ship_lag) AS shipped_lines, count(delivery_lag) AS delivered_lines,
           avg(ship_lag) AS mean_ship_lag, avg(delivery_lag) AS mean_delivery_lag,
           count(*) FILTER (ship_lag > ship_promise_days) / nullif(shipped_lines, 0) AS late_rate,
           count(*) FILTER (delivery_lag > delivery_promise_days) / nullif(delivered_lines, 0) AS overdue_rate
    FROM lines GROUP BY view_name
), funnels AS (
    SELECT view_name, coalesce(sum(exposure), 0)::BIGINT AS exposure, coalesce(sum(visitors), 0)::BIGINT AS visitors,
           coalesce(sum(carts), 0)::BIGINT AS carts, coalesce(sum(orders), 0)::BIGINT AS traffic_orders,
           sum(orders) / nullif(sum(visitors), 0) AS order_rate
    FROM views LEFT JOIN load_traffic
      ON open OR (channel IN ('雀屿购', '萤汀直播', '未知') AND day BETWEEN '2024-07-01' AND '2024-12-31')
    GROUP BY view_name
)
SELECT * FROM figures JOIN funnels USING (view_name)
