-- uses: valid_lines
WITH trimmed AS (
    SELECT regexp_replace(COLUMNS(['product_id', 'sale_status']), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM product_master
), listed AS (
    SELECT DISTINCT product_id FROM trimmed WHERE sale_status = '在售' AND product_id <> ''
)
SELECT count(listed.product_id) AS on_sale_skus, count(sold.product_id) AS skus_in_orders,
       count(*) FILTER (listed.product_id = sold.product_id) AS sold_skus, on_sale_skus - sold_skus AS unsold_skus,
       skus_in_orders - sold_skus AS unregistered_skus, sold_skus / nullif(on_sale_skus, 0) AS sell_through_rate
FROM listed
FULL JOIN (SELECT DISTINCT product_id FROM valid_lines WHERE product_id <> '未知') sold ON listed.product_id = sold.product_id
