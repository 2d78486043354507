-- uses: valid_orders, product_master_upsert
SELECT brand, row_number() OVER (ORDER BY round(sum(amount), 2) DESC, brand) AS gmv_rank,
       sum(amount) AS gmv, count(order_id) AS orders,
       sum(amount) / (SELECT nullif(sum(amount), 0) FROM valid_orders) AS gmv_share
FROM valid_orders JOIN product_master_upsert USING (product_id)
WHERE brand IS NOT NULL GROUP BY brand QUALIFY gmv_rank <= 10
