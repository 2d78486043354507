-- uses: clean_orders, parse_order_times
SELECT o.*, t.order_month, t.ship_lag_days AS ship_lag, t.delivery_lag_days AS delivery_lag,
       coalesce(t.ship_lag_days > o.ship_promise_days, false) AS late,
       coalesce(t.delivery_lag_days > o.delivery_promise_days, false) AS overdue
FROM clean_orders o JOIN parse_order_times t USING (row_no)
