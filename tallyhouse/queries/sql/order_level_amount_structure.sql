-- uses: order_level_clean
SELECT measure, amount, amount / (SELECT nullif(sum(order_amount), 0) FROM order_level_clean) AS of_order_amount
FROM (
    SELECT 'order_amount' AS measure, coalesce(sum(order_amount), 0) AS amount FROM order_level_clean
    UNION ALL SELECT 'paid_amount', coalesce(sum(paid_amount), 0) FROM order_level_clean
    UNION ALL SELECT 'refund_amount', sum(refund_amount) FROM order_level_clean
)
