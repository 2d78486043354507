-- uses: clean_orders
SELECT row_no, order_id, order_ts, channel, user_id, status, amount, is_valid, times_seen, first_received_at
FROM clean_orders
JOIN (
    SELECT min(row_no) AS row_no, count(*) AS times_seen, min(received_at) AS first_received_at
    FROM order_sheet GROUP BY order_id
) USING (row_no)
