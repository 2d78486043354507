-- uses: customer_totals
SELECT bucket, count(user_id) AS customers, count(user_id) / (SELECT nullif(count(*), 0) FROM customer_totals) AS share
FROM (VALUES ('1 单', 1, 1), ('2 单', 2, 2), ('3-4 单', 3, 4), ('5 单及以上', 5, 1e18)) buckets(bucket, low, high)
LEFT JOIN customer_totals ON orders BETWEEN low AND high
GROUP BY bucket
