-- uses: rfm_customers
SELECT segment, count(*) AS customers, sum(monetary) AS gmv, count(*) / sum(count(*)) OVER () AS customer_share,
       sum(monetary) / nullif(sum(sum(monetary)) OVER (), 0) AS gmv_share,
       avg(recency_days) AS mean_recency_days, avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary
FROM rfm_customers GROUP BY segment
