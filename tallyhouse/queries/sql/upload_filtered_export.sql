-- uses: upload_clean_lines
SELECT row_no, l.order_id, c.order_ts, c.channel, c.product_name, l.quantity, p.stated_amount, l.status, c.refund_reason
FROM upload_clean_lines l JOIN upload_cells c USING (row_no) JOIN upload_parse_cells p USING (row_no)
WHERE l.channel IN ('雀屿购', '萤汀直播', '未知')
  AND (l.order_ts IS NULL OR l.order_ts::DATE BETWEEN '2024-07-01' AND '2024-12-31')
