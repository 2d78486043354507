-- uses: timed_orders
SELECT ship_lag AS lag_days, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM timed_orders WHERE ship_lag IS NOT NULL GROUP BY ship_lag
