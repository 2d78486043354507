-- uses: valid_orders
SELECT province, row_number() OVER (ORDER BY round(sum(amount), 2) DESC, province) AS gmv_rank,
       sum(amount) AS gmv, count(order_id) AS orders, count(DISTINCT user_id) AS customers,
       count(DISTINCT user_id) FILTER (user_id <> '未知') AS known_customers,
       sum(amount) / nullif(count(order_id), 0) AS aov,
       sum(amount) / (SELECT nullif(sum(amount), 0) FROM valid_orders) AS gmv_share
FROM valid_orders WHERE EXISTS (FROM valid_orders WHERE province <> '未知') GROUP BY province
