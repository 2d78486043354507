SELECT dropped.row_no, dropped.order_id, kept.row_no AS kept_row_no,
       concat_ws(',',
           if(dropped.amount IS DISTINCT FROM kept.amount, 'amount', NULL),
           if(dropped.carrier IS DISTINCT FROM kept.carrier, 'carrier', NULL),
           if(dropped.category IS DISTINCT FROM kept.category, 'category', NULL),
           if(dropped.channel IS DISTINCT FROM kept.channel, 'channel', NULL),
           if(dropped.delivered_ts IS DISTINCT FROM kept.delivered_ts, 'delivered_ts', NULL),
           if(dropped.delivery_promise_days IS DISTINCT FROM kept.delivery_promise_days, 'delivery_promise_days', NULL),
           if(dropped.order_ts IS DISTINCT FROM kept.order_ts, 'order_ts', NULL),
           if(dropped.product_id IS DISTINCT FROM kept.product_id, 'product_id', NULL),
           if(dropped.product_name IS DISTINCT FROM kept.product_name, 'product_name', NULL),
           if(dropped.province IS DISTINCT FROM kept.province, 'province', NULL),
           if(dropped.quantity IS DISTINCT FROM kept.quantity, 'quantity', NULL),
           if(dropped.refund_reason IS DISTINCT FROM kept.refund_reason, 'refund_reason', NULL),
           if(dropped.ship_promise_days IS DISTINCT FROM kept.ship_promise_days, 'ship_promise_days', NULL),
           if(dropped.ship_ts IS DISTINCT FROM kept.ship_ts, 'ship_ts', NULL),
           if(dropped.status IS DISTINCT FROM kept.status, 'status', NULL),
           if(dropped.unit_price IS DISTINCT FROM kept.unit_price, 'unit_price', NULL),
           if(dropped.user_id IS DISTINCT FROM kept.user_id, 'user_id', NULL)
       ) AS changed_fields,
       changed_fields = '' AS is_exact_copy, kept.status AS kept_status, dropped.status AS dropped_status
FROM (SELECT *, min(row_no) OVER (PARTITION BY order_id) AS first_row_no FROM order_sheet) dropped
JOIN order_sheet kept ON kept.row_no = dropped.first_row_no
WHERE dropped.row_no <> kept.row_no
