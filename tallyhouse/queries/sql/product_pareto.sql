-- uses: valid_orders
WITH keyed AS (
    SELECT *, lower(regexp_replace(product_name, '[\s\v\x85\pZ]', '', 'g')) AS product_key,
           count(*) OVER (PARTITION BY product_name) AS uses
    FROM valid_orders
), products AS (
    SELECT product_key, first(product_name ORDER BY uses DESC, product_name) AS product_name,
           row_number() OVER (ORDER BY round(sum(amount), 2) DESC, product_key) AS gmv_rank,
           sum(amount) AS gmv, count(order_id) AS orders, sum(quantity) AS quantity
    FROM keyed GROUP BY product_key
)
SELECT *, gmv / nullif(sum(gmv) OVER (), 0) AS gmv_share,
       sum(gmv) OVER (ORDER BY gmv_rank) / nullif(sum(gmv) OVER (), 0) AS cumulative_share
FROM products
