-- uses: valid_orders
SELECT concat(1 - grouping(m), 1 - grouping(ch), 1 - grouping(ca), 1 - grouping(p)) AS grain,
       coalesce(m, '*') AS order_month, coalesce(ch, '*') AS channel,
       coalesce(ca, '*') AS category, coalesce(p, '*') AS province,
       sum(amount) AS gmv, sum(quantity) AS quantity, count(order_id) AS orders,
       count(DISTINCT nullif(user_id, '未知')) AS customers
FROM (
    SELECT coalesce(strftime(order_ts, '%Y-%m'), '未知') AS m, channel AS ch, category AS ca, province AS p,
           amount, quantity, order_id, user_id
    FROM valid_orders
)
GROUP BY CUBE (m, ch, ca, p) HAVING count(*) > 0
