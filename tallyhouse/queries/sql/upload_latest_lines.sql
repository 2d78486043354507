-- uses: upload_clean_lines
SELECT row_no, row_number() OVER (ORDER BY order_ts DESC NULLS LAST, row_no) AS recency_rank,
       order_id, order_ts, channel, product_name, category, quantity, amount, user_id, status
FROM upload_clean_lines QUALIFY recency_rank <= 500
