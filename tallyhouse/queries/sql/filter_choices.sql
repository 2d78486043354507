-- uses: clean_orders, order_level_clean, upload_clean_lines
WITH all_rows AS (
    SELECT 'detail' AS source, channel AS choice, order_ts FROM clean_orders
    UNION ALL SELECT 'order_level', province, order_ts FROM order_level_clean
    UNION ALL SELECT 'upload', channel, order_ts FROM upload_clean_lines
), bounds AS (
    SELECT source, min(order_ts)::DATE AS first_day, max(order_ts)::DATE AS last_day FROM all_rows GROUP BY source
)
SELECT source, choice, count(*) AS row_count, count(*) - count(order_ts) AS undated_rows, first_day, last_day
FROM all_rows JOIN bounds USING (source) WHERE choice IS NOT NULL GROUP BY ALL
