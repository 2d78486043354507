-- uses: upload_status_labels, upload_parse_cells
SELECT row_no, p.order_id, p.order_ts, coalesce(c.channel, '未知') AS channel, coalesce(c.product_id, '未知') AS product_id,
       coalesce(c.product_name, '未提供商品名称') AS product_name, p.unit_price, p.quantity,
       coalesce(p.unit_price * p.quantity, p.stated_amount) AS amount,
       coalesce(c.user_id, '未知') AS user_id, c.province, s.status,
       p.stated_amount IS NOT NULL AND s.status NOT IN ('已退款', '已取消', '待付款') AS is_valid,
       coalesce(c.category, '未提供品类') AS category, p.ship_promise_days, c.carrier, p.delivery_promise_days,
       p.ship_ts, p.delivered_ts, c.refund_reason
FROM upload_cells c JOIN upload_parse_cells p USING (row_no) JOIN upload_status_labels s USING (row_no)
QUALIFY row_no = min(row_no) OVER (
    PARTITION BY c.order_id, p.order_id, s.status, round(p.unit_price, 6), round(p.quantity, 6), round(p.stated_amount, 6),
                 c.order_ts, c.channel, c.product_id, c.product_name, c.user_id, c.province, c.category,
                 c.ship_promise_days, c.carrier, c.delivery_promise_days, c.ship_ts, c.delivered_ts, c.refund_reason
)
