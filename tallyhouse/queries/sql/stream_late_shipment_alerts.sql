-- uses: timed_orders
SELECT carrier, date_trunc('week', order_ts)::DATE AS week_start, count(*) AS shipped_orders,
       count(*) FILTER (late) AS late_orders, late_orders / shipped_orders AS late_rate
FROM timed_orders WHERE ship_lag IS NOT NULL AND carrier <> '未知'
GROUP BY carrier, week_start HAVING shipped_orders >= 5 AND late_rate > 0.04
