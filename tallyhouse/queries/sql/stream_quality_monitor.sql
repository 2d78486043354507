-- uses: parse_order_numbers, parse_order_times
SELECT received_at::DATE AS received_day, count(*) AS row_count, count(*) - count(order_id) AS missing_ids,
       count(*) - count(s.order_ts) AS missing_dates, count(s.order_ts) - count(t.order_ts) AS unreadable_dates,
       count(*) - count(n.unit_price) AS bad_prices, count(*) - count(n.quantity) AS missing_quantities,
       count(*) FILTER (round(abs(amount_raw - n.unit_price * n.quantity), 8) > 0.01) AS amount_mismatches
FROM order_sheet s JOIN parse_order_numbers n USING (row_no) JOIN parse_order_times t USING (row_no)
GROUP BY received_day
