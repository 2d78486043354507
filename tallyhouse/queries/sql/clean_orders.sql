-- uses: parse_order_numbers, parse_order_times
SELECT row_no, s.order_id, s.order_ts AS order_ts_raw, t.order_ts,
       coalesce(s.channel, '未知') AS channel, coalesce(s.product_id, '未知') AS product_id,
       coalesce(s.product_name, '未知') AS product_name,
       n.unit_price, n.quantity, n.amount_raw, n.unit_price * n.quantity AS amount,
       coalesce(s.user_id, '未知') AS user_id, coalesce(s.province, '未知') AS province,
       s.status, s.status IS NULL OR s.status NOT IN ('已退款', '已取消') AS is_valid,
       coalesce(s.category, '未知') AS category, n.ship_promise_days, coalesce(s.carrier, '未知') AS carrier,
       n.delivery_promise_days, t.ship_ts, t.delivered_ts, s.refund_reason
FROM order_sheet s JOIN parse_order_numbers n USING (row_no) JOIN parse_order_times t USING (row_no)
WHERE row_no IN (SELECT min(row_no) FROM order_sheet GROUP BY order_id)
