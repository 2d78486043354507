-- uses: clean_orders, load_traffic
WITH views(view_name, channels, windowed) AS (
    VALUES ('default', []::VARCHAR[], false), ('channels', ['岚禾商城', 'Vornle Mall'], false),
           ('quarter', ['岚禾商城', 'Vornle Mall'],
            (SELECT (min(order_ts)::DATE = '2024-10-01' AND max(order_ts)::DATE = '2024-12-31') IS NOT TRUE FROM clean_orders))
), kept_orders AS (
    SELECT view_name, count(row_no) AS row_count, count(row_no) - count(order_ts) AS undated_rows,
           count(order_ts) FILTER (channel <> '未知') AS attributable_orders,
           coalesce(sum(amount) FILTER (is_valid), 0) AS gmv,
           count(order_id) FILTER (is_valid AND amount IS NOT NULL) AS orders, gmv / nullif(orders, 0) AS aov,
           count(DISTINCT user_id) FILTER (is_valid AND amount IS NOT NULL AND user_id <> '未知') AS customers
    FROM views LEFT JOIN clean_orders
      ON (channels = [] OR channel IN channels) AND (NOT windowed OR order_ts::DATE BETWEEN '2024-10-01' AND '2024-12-31')
    GROUP BY view_name
), kept_traffic AS (
    SELECT view_name, coalesce(sum(visitors), 0)::BIGINT AS visitors, coalesce(sum(orders), 0)::BIGINT AS traffic_orders
    FROM views LEFT JOIN load_traffic
      ON (channels = [] OR channel IN channels) AND (NOT windowed OR day BETWEEN '2024-10-01' AND '2024-12-31')
    GROUP BY view_name
)
SELECT *, traffic_orders / nullif(visitors, 0) AS order_rate FROM kept_orders JOIN kept_traffic USING (view_name)
