-- uses: timed_orders
SELECT carrier, row_number() OVER (ORDER BY count(*) FILTER (late) / count(ship_lag), carrier) AS late_rank,
       count(ship_lag) AS shipped_orders, avg(ship_lag) AS mean_ship_lag, count(*) FILTER (late) AS late_orders,
       late_orders / shipped_orders AS late_rate, count(delivery_lag) AS delivered_orders,
       avg(delivery_lag) AS mean_delivery_lag, count(*) FILTER (overdue) / nullif(delivered_orders, 0) AS overdue_rate
FROM timed_orders WHERE carrier <> '未知' GROUP BY carrier HAVING count(ship_lag) > 0
