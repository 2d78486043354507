-- uses: valid_orders
SELECT strftime(order_ts, '%Y-%m') AS order_month, sum(amount) AS gmv, count(order_id) AS orders,
       sum(quantity) AS quantity, sum(amount) / nullif(count(order_id), 0) AS aov
FROM valid_orders WHERE order_ts IS NOT NULL GROUP BY order_month
