-- uses: upload_clean_lines
SELECT channel, count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (status = '已退款') AS refund_orders,
       refund_orders / count(DISTINCT order_id) AS refund_rate,
       coalesce(sum(abs(amount)) FILTER (status = '已退款'), 0) AS refund_amount,
       coalesce(sum(amount) FILTER (is_valid), 0) AS gmv
FROM upload_clean_lines GROUP BY channel
