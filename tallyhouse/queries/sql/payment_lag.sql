-- uses: order_level_clean
SELECT count(hours) AS timed_orders, count(*) FILTER (hours < 0) AS negative_lags,
       quantile_cont(hours, 0.5) FILTER (hours >= 0) AS median_hours,
       quantile_cont(hours, 0.9) FILTER (hours >= 0) AS p90_hours
FROM (SELECT (epoch(pay_ts) - epoch(order_ts)) / 3600 AS hours FROM order_level_clean)
