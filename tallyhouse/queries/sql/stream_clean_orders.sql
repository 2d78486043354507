-- uses: clean_orders
SELECT row_no, order_id, order_ts, channel, product_id, user_id, status, unit_price, quantity, amount, is_valid
FROM clean_orders
