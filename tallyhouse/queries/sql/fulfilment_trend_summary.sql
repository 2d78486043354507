-- uses: fulfilment_monthly
SELECT count(*) AS months, avg(late_rate) AS mean_late_rate, avg(overdue_rate) AS mean_overdue_rate,
       first(order_month ORDER BY late_rate DESC, order_month) AS peak_late_month, max(late_rate) AS peak_late_rate,
       count(*) FILTER (late_rate > 0.04) AS months_above_line
FROM fulfilment_monthly WHERE NOT small_sample HAVING count(*) > 0
