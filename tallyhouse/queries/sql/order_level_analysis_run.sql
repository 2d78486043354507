-- uses: order_level_checks
SELECT count(order_id) AS orders, coalesce(sum(order_amount), 0) AS order_amount,
       coalesce(sum(paid_amount), 0) AS paid_amount, count(pay_ts) AS pay_time_orders,
       count(*) FILTER (paid_amount > 0) AS positive_paid_orders,
       pay_time_orders / nullif(count(order_id), 0) AS pay_time_rate,
       positive_paid_orders / nullif(count(order_id), 0) AS positive_paid_rate,
       sum(paid_amount) / nullif(positive_paid_orders, 0) AS paid_aov,
       CASE WHEN count(refund_amount) > 0 THEN count(*) FILTER (refund_amount > 0) END AS refund_orders,
       sum(refund_amount) AS refund_amount, sum(refund_amount) / nullif(sum(order_amount), 0) AS refund_to_order_amount,
       min(order_ts)::DATE AS first_order_day, max(order_ts)::DATE AS last_order_day,
       NOT EXISTS (FROM order_level_checks WHERE NOT passed) AS checks_passed
FROM order_level_clean
