-- uses: customer_acquisition
SELECT first_month AS cohort_month, date_diff('month', first_order, order_ts)::INTEGER AS months_since,
       count(DISTINCT user_id) AS active_customers, new_customers AS cohort_customers,
       count(DISTINCT user_id) / new_customers AS retention, sum(amount) AS gmv
FROM valid_orders JOIN customer_totals USING (user_id)
JOIN customer_acquisition ON first_month = strftime(first_order, '%Y-%m')
WHERE order_ts IS NOT NULL GROUP BY cohort_month, months_since, new_customers
