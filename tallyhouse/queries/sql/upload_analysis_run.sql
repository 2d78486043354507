-- uses: upload_clean_lines
SELECT (SELECT count(*) FROM upload_lines) AS raw_rows, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (is_valid) AS valid_orders, coalesce(sum(amount) FILTER (is_valid), 0) AS gmv,
       coalesce(sum(quantity) FILTER (is_valid), 0) AS quantity, gmv / nullif(valid_orders, 0) AS aov,
       count(DISTINCT order_id) FILTER (status = '已退款') AS refund_orders,
       coalesce(sum(abs(amount)) FILTER (status = '已退款'), 0) AS refund_amount,
       refund_orders / nullif(count(DISTINCT order_id), 0) AS refund_rate,
       count(ship_lag) AS shipped_lines, count(delivery_lag) AS delivered_lines,
       avg(ship_lag) AS mean_ship_lag, avg(delivery_lag) AS mean_delivery_lag,
       count(*) FILTER (ship_lag > ship_promise_days) / nullif(shipped_lines, 0) AS late_rate,
       count(*) FILTER (delivery_lag > delivery_promise_days) / nullif(delivered_lines, 0) AS overdue_rate
FROM (
    SELECT *, floor((epoch(ship_ts) - epoch(order_ts)) / 86400) AS ship_lag,
           floor((epoch(delivered_ts) - epoch(ship_ts)) / 86400) AS delivery_lag
    FROM upload_clean_lines
)
