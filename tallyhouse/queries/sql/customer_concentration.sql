-- uses: customer_totals
WITH placed AS (
    SELECT monetary, row_number() OVER (ORDER BY monetary DESC) <= greatest(1, round_even(count(*) OVER () / 10, 0)) AS top
    FROM customer_totals
)
SELECT count(*) AS customers, count(*) FILTER (top) AS top_customers, sum(monetary) FILTER (top) AS top_gmv,
       top_gmv / (SELECT nullif(sum(amount), 0) FROM valid_orders) AS top_gmv_share, count(*) < 10 AS small_sample
FROM placed
