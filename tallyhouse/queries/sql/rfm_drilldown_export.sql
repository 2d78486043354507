-- uses: rfm_customers
SELECT user_id, row_number() OVER (ORDER BY round(monetary, 2) DESC, user_id) AS spend_rank,
       last_order::DATE AS last_order_day, recency_days, frequency, monetary, segment
FROM rfm_customers WHERE segment = '重要挽留客户'
