-- uses: valid_lines
WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_id FROM valid_lines WHERE product_id <> '未知'
), everything AS (
    SELECT count(DISTINCT order_id) FROM contents
), common AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS own FROM contents
    QUALIFY own >= 3 AND own * 1000 >= (FROM everything)
), subsets(order_id, items, by_chance) AS (
    SELECT order_id, [product_id], own / (FROM everything) FROM common
    UNION ALL
    SELECT order_id, items || [product_id], by_chance * own / (FROM everything)
    FROM subsets JOIN common USING (order_id) WHERE product_id > items[-1] AND len(items) < 4
)
SELECT array_to_string(items, ',') AS products, len(items)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / (FROM everything) AS support, count(*) / (FROM everything) / min(by_chance) AS lift
FROM subsets WHERE len(items) > 1 GROUP BY items HAVING count(*) >= 3 AND count(*) * 1000 >= (FROM everything)
