-- uses: valid_orders
SELECT user_id, count(order_id) AS orders, sum(amount) AS monetary,
       min(order_ts) AS first_order, max(order_ts) AS last_order
FROM valid_orders WHERE user_id <> '未知' GROUP BY user_id
