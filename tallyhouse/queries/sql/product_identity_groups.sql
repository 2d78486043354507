-- uses: clean_orders
WITH RECURSIVE links AS (
    SELECT DISTINCT product_id, lower(regexp_replace(product_name, '[\s\v\x85\pZ]', '', 'g')) AS name_key
    FROM clean_orders WHERE product_id <> '未知' AND product_name <> '未知' AND name_key <> ''
), products AS (
    SELECT product_id, coalesce(sum(amount) FILTER (is_valid), 0) AS gmv
    FROM clean_orders WHERE product_id <> '未知' GROUP BY product_id
), reached(product_id, other) AS (
    SELECT product_id, product_id FROM products
    UNION
    SELECT r.product_id, b.product_id
    FROM reached r JOIN links a ON a.product_id = r.other JOIN links b ON b.name_key = a.name_key
)
SELECT product_id, group_id, count(*) OVER members AS group_size, sum(gmv) OVER members AS group_gmv
FROM products JOIN (SELECT product_id, min(other) AS group_id FROM reached GROUP BY product_id) USING (product_id)
WINDOW members AS (PARTITION BY group_id)
