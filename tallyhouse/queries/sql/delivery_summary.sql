-- uses: timed_orders
SELECT count(delivery_lag) AS delivered_orders, avg(delivery_lag) AS mean_lag,
       count(*) FILTER (overdue) AS overdue_orders, overdue_orders / nullif(delivered_orders, 0) AS overdue_rate,
       count(order_id) AS ordered_ids, count(order_id) FILTER (ship_lag IS NOT NULL) AS shipped_ids,
       count(order_id) FILTER (delivery_lag IS NOT NULL) AS delivered_ids,
       ordered_ids >= shipped_ids AND shipped_ids >= delivered_ids AS funnel_narrows
FROM timed_orders
