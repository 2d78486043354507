-- uses: upload_clean_lines
WITH tallies AS (
    SELECT count(*) AS "rows", count(DISTINCT p.order_id) AS unique_orders,
           count(*) - (SELECT count(*) FROM upload_clean_lines) AS duplicates,
           count(*) - count(p.order_ts) AS missing_dates, count(*) - count(p.unit_price) AS missing_prices,
           count(*) - count(p.quantity) AS missing_quantities, count(*) - count(stated_amount) AS missing_amounts,
           count(*) FILTER (p.quantity = 0) AS zero_quantities, count(*) FILTER (p.quantity < 0) AS negative_quantities,
           count(*) FILTER (round(abs(stated_amount - p.unit_price * p.quantity), 8) > 0.01) AS amount_mismatches,
           count(*) - count(channel) AS missing_channels, count(*) - count(product_id) AS missing_product_ids,
           count(*) - count(user_id) AS missing_user_ids
    FROM upload_cells JOIN upload_parse_cells p USING (row_no)
)
SELECT measure, tally, tally / (SELECT nullif(count(*), 0) FROM upload_lines) AS share
FROM (UNPIVOT tallies ON COLUMNS(*) INTO NAME measure VALUE tally)
