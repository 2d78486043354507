-- uses: parse_order_numbers
SELECT count(*) AS row_count, count(DISTINCT order_id) AS unique_orders,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_sheet)) AS duplicate_rows,
       count(*) FILTER (order_ts IS NULL) AS missing_dates,
       count(*) FILTER (n.unit_price IS NULL) AS bad_prices,
       count(*) FILTER (n.quantity IS NULL) AS missing_quantities,
       count(*) FILTER (n.quantity = 0) AS zero_quantities,
       count(*) FILTER (n.quantity < 0) AS negative_quantities,
       count(*) FILTER (amount_raw IS NULL) AS missing_amounts,
       count(*) FILTER (round(abs(amount_raw - n.unit_price * n.quantity), 8) > 0.01) AS amount_mismatches,
       count(*) FILTER (channel IS NULL) AS missing_channels,
       count(*) FILTER (product_id IS NULL) AS missing_product_ids,
       count(*) FILTER (user_id IS NULL) AS missing_user_ids,
       count(*) FILTER (province IS NULL) AS missing_provinces
FROM order_sheet JOIN parse_order_numbers n USING (row_no)
