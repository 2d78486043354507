-- uses: order_level_clean
SELECT province, row_number() OVER (ORDER BY round(paid_amount, 2) DESC, orders DESC, province) AS paid_rank,
       orders, order_amount, paid_amount, refund_amount
FROM (
    SELECT province, count(order_id) AS orders, coalesce(sum(order_amount), 0) AS order_amount,
           coalesce(sum(paid_amount), 0) AS paid_amount, coalesce(sum(refund_amount), 0) AS refund_amount
    FROM order_level_clean WHERE province IS NOT NULL GROUP BY province
)
