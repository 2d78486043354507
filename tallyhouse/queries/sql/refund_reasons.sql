-- uses: clean_orders
SELECT refund_reason, count(*) AS refunds, count(*) / sum(count(*)) OVER () AS share
FROM clean_orders WHERE status = '已退款' AND refund_reason IS NOT NULL GROUP BY refund_reason
