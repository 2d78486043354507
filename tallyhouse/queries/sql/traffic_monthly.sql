-- uses: load_traffic
SELECT strftime(day, '%Y-%m') AS traffic_month, sum(exposure)::BIGINT AS exposure, sum(visitors)::BIGINT AS visitors,
       sum(carts)::BIGINT AS carts, sum(orders)::BIGINT AS orders, sum(orders) / nullif(sum(visitors), 0) AS order_rate
FROM load_traffic GROUP BY traffic_month
