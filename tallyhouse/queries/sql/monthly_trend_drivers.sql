-- uses: monthly_gmv
SELECT peak.m AS peak_month, peak.gmv AS peak_gmv, trough.m AS trough_month, trough.gmv AS trough_gmv,
       (peak.gmv - trough.gmv) / nullif(trough.gmv, 0) AS swing_ratio, corr_orders, corr_aov,
       CASE round(corr_orders, 9) >= round(corr_aov, 9) WHEN true THEN '订单量' WHEN false THEN '客单价' END AS driver
FROM (
    SELECT first({m: order_month, gmv: gmv} ORDER BY round(gmv, 2) DESC, order_month) AS peak,
           first({m: order_month, gmv: gmv} ORDER BY round(gmv, 2), order_month) AS trough,
           CASE WHEN count(DISTINCT round(gmv, 6)) > 1 AND count(DISTINCT orders) > 1
                THEN corr(gmv, orders) END AS corr_orders,
           CASE WHEN count(DISTINCT round(gmv, 6)) > 1 AND count(DISTINCT round(aov, 6)) > 1 AND count(aov) = count(*)
                THEN corr(gmv, aov) END AS corr_aov
    FROM monthly_gmv HAVING count(*) > 0
)
