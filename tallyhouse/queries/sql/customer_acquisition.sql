-- uses: customer_totals
SELECT strftime(first_order, '%Y-%m') AS first_month, count(*) AS new_customers
FROM customer_totals WHERE first_order IS NOT NULL GROUP BY first_month
