-- uses: valid_orders
SELECT coalesce(sum(amount), 0) AS gmv, count(order_id) AS orders, sum(amount) / nullif(count(order_id), 0) AS aov,
       coalesce(sum(quantity), 0) AS quantity, count(DISTINCT user_id) FILTER (user_id <> '未知') AS customers,
       sum(quantity) / nullif(count(order_id), 0) AS items_per_order
FROM valid_orders
