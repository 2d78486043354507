-- uses: order_level_clean
SELECT view_name, count(row_no) AS row_count, count(row_no) - count(order_ts) AS undated_rows, count(order_id) AS orders,
       coalesce(sum(order_amount), 0) AS order_amount, coalesce(sum(paid_amount), 0) AS paid_amount,
       sum(refund_amount) AS refund_amount, count(pay_ts) / nullif(count(order_id), 0) AS pay_time_rate,
       count(*) FILTER (paid_amount > 0) / nullif(count(order_id), 0) AS positive_paid_rate
FROM (VALUES ('all_regions', NULL), ('three_regions', ['岚川省', '澜屿省', '沅浦市']), ('no_regions', [])) views(view_name, regions)
LEFT JOIN order_level_clean
  ON (regions IS NULL OR province IN regions) AND (order_ts IS NULL OR order_ts::DATE BETWEEN '2024-10-01' AND '2024-12-31')
GROUP BY view_name
