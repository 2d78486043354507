-- uses: valid_orders
SELECT DISTINCT product_id FROM valid_orders WHERE product_id <> '未知'
