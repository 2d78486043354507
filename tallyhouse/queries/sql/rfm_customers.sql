-- uses: valid_orders
WITH histories AS (
    SELECT user_id, max(order_ts) AS last_order, count(order_id) AS frequency, sum(amount) AS monetary,
           floor((epoch(max(max(order_ts)) OVER ()) - epoch(max(order_ts))) / 86400)::BIGINT AS recency_days
    FROM valid_orders WHERE user_id <> '未知' AND order_ts IS NOT NULL GROUP BY user_id
), tiered AS (
    SELECT *, [CASE WHEN n < 3 OR 3 * (k - 1) <= n - 1 THEN 1 WHEN 3 * (k - 1) <= 2 * (n - 1) THEN 2 ELSE 3 END
               FOR k IN ranks] AS tier
    FROM (
        SELECT *, count(*) OVER () AS n,
               [row_number() OVER (ORDER BY recency_days DESC, user_id), row_number() OVER (ORDER BY frequency, user_id),
                row_number() OVER (ORDER BY round(monetary, 2), user_id)] AS ranks
        FROM histories
    )
)
SELECT user_id, last_order, frequency, monetary, recency_days, tier[1] AS r_tier, tier[2] AS f_tier, tier[3] AS m_tier,
       CASE WHEN tier[1] = 3 AND tier[2] >= 2 AND tier[3] >= 2 THEN '重要价值客户'
            WHEN tier[1] = 1 AND (tier[2] >= 2 OR tier[3] >= 2) THEN '重要挽留客户'
            WHEN tier[1] >= 2 AND tier[2] = 1 THEN '潜力客户'
            ELSE '一般客户' END AS segment
FROM tiered
