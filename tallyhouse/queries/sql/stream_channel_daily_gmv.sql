-- uses: clean_orders
SELECT order_ts::DATE AS order_day, channel, count(*) AS placed_orders, count(amount) FILTER (is_valid) AS valid_orders,
       count(*) FILTER (status = '已退款') AS refunds, coalesce(sum(amount) FILTER (is_valid), 0) AS gmv
FROM clean_orders WHERE order_ts IS NOT NULL GROUP BY order_day, channel
