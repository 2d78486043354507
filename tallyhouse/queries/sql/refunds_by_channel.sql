-- uses: clean_orders
SELECT grouping(o.channel) = 1 AS is_total, coalesce(o.channel, '*') AS channel, count(order_id) AS orders,
       count(*) FILTER (status = '已退款') AS refunds, refunds / nullif(count(order_id), 0) AS refund_rate,
       coalesce(sum(abs(amount)) FILTER (status = '已退款'), 0) AS refund_amount
FROM clean_orders o GROUP BY ROLLUP (o.channel)
