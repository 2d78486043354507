-- uses: order_level_clean
SELECT (SELECT count(*) FROM platform_orders) AS raw_rows,
       (SELECT count(DISTINCT order_id) FROM platform_orders) AS raw_unique_ids, count(*) AS clean_rows,
       (SELECT count(*) FROM platform_orders) - count(*) AS duplicates_removed,
       count(*) - count(order_id) AS missing_order_ids, count(*) - count(order_ts) AS missing_order_ts,
       count(*) - count(pay_ts) AS missing_pay_ts, count(*) - count(order_amount) AS missing_order_amounts,
       count(*) - count(paid_amount) AS missing_paid_amounts, count(*) - count(refund_amount) AS missing_refund_amounts,
       coalesce(sum(order_amount), 0) AS total_order_amount, coalesce(sum(paid_amount), 0) AS total_paid_amount,
       coalesce(sum(refund_amount), 0) AS total_refund_amount
FROM order_level_clean
