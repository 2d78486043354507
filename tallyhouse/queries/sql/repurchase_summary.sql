-- uses: customer_totals
SELECT count(*) AS customers, count(*) FILTER (orders >= 2) AS repeat_customers,
       repeat_customers / nullif(count(*), 0) AS repeat_rate, sum(orders) / nullif(count(*), 0) AS orders_per_customer
FROM customer_totals
