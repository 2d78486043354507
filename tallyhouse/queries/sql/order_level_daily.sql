-- uses: order_level_clean
SELECT order_ts::DATE AS order_day, count(order_id) AS orders, coalesce(sum(order_amount), 0) AS order_amount,
       coalesce(sum(paid_amount), 0) AS paid_amount, coalesce(sum(refund_amount), 0) AS refund_amount,
       count(pay_ts) AS pay_time_orders, count(*) FILTER (paid_amount > 0) AS positive_paid_orders
FROM order_level_clean WHERE order_ts IS NOT NULL GROUP BY order_day
