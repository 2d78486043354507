-- uses: traffic_cell_reconciliation
SELECT strftime(day, '%Y-%m') AS report_month, channel, sum(traffic_orders)::BIGINT AS traffic_orders,
       sum(attributable_orders)::BIGINT AS attributable_orders, sum(difference)::BIGINT AS difference,
       sum(difference) = 0 AS passed
FROM traffic_cell_reconciliation GROUP BY report_month, channel
