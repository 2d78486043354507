-- uses: valid_orders
SELECT category, row_number() OVER (ORDER BY round(sum(amount), 2) DESC, category) AS gmv_rank,
       sum(amount) AS gmv, count(order_id) AS orders, sum(quantity) AS quantity,
       sum(amount) / nullif(count(order_id), 0) AS aov,
       sum(amount) / (SELECT nullif(sum(amount), 0) FROM valid_orders) AS gmv_share
FROM valid_orders WHERE EXISTS (FROM valid_orders WHERE category <> '未知') GROUP BY category
