-- uses: timed_orders
SELECT order_month, count(ship_lag) AS shipped_orders, count(*) FILTER (late) / nullif(shipped_orders, 0) AS late_rate,
       count(delivery_lag) AS delivered_orders, count(*) FILTER (overdue) / nullif(delivered_orders, 0) AS overdue_rate,
       shipped_orders < 5 AS small_sample
FROM timed_orders WHERE order_month IS NOT NULL AND coalesce(ship_lag, delivery_lag) IS NOT NULL GROUP BY order_month
