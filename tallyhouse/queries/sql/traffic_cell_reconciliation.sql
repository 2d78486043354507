-- uses: load_traffic, clean_orders
SELECT day, channel, coalesce(reports, 0) AS traffic_rows, coalesce(reported, 0) AS traffic_orders,
       coalesce(placed, 0) AS attributable_orders, traffic_orders - attributable_orders AS difference
FROM (SELECT day, channel, count(*) AS reports, sum(orders)::BIGINT AS reported FROM load_traffic GROUP BY ALL)
FULL JOIN (
    SELECT order_ts::DATE AS day, channel, count(*) AS placed
    FROM clean_orders WHERE order_ts IS NOT NULL AND channel <> '未知' GROUP BY ALL
) USING (day, channel)
