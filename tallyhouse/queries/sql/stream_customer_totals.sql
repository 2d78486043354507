-- uses: customer_totals
SELECT *, orders >= 2 AS is_repeat FROM customer_totals
