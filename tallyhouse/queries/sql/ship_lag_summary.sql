-- uses: timed_orders
SELECT count(*) AS shipped_orders, avg(ship_lag) AS mean_lag, quantile_cont(ship_lag::DOUBLE, 0.5) AS median_lag,
       quantile_cont(ship_lag::DOUBLE, 0.9) AS p90_lag, max(ship_lag) AS max_lag, count(*) FILTER (late) AS late_orders,
       late_orders / nullif(count(*), 0) AS late_rate, coalesce(late_rate > 0.04, false) AS above_line
FROM timed_orders WHERE ship_lag IS NOT NULL
