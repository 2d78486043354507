-- uses: load_traffic, channel_gmv
WITH channels AS (
    SELECT channel, sum(exposure)::BIGINT AS exposure, sum(visitors)::BIGINT AS visitors,
           sum(carts)::BIGINT AS carts, sum(orders)::BIGINT AS orders
    FROM load_traffic GROUP BY channel
), compared AS (
    SELECT c.*, visitors / nullif(exposure, 0) AS visit_rate, carts / nullif(visitors, 0) AS cart_rate,
           c.orders / nullif(visitors, 0) AS order_rate, exposure / nullif(sum(exposure) OVER (), 0) AS exposure_share,
           coalesce(s.gmv, 0) AS gmv, coalesce(s.gmv, 0) / (SELECT nullif(sum(amount), 0) FROM valid_orders) AS gmv_share
    FROM channels c LEFT JOIN channel_gmv s USING (channel)
)
SELECT *, gmv_share - exposure_share AS share_gap FROM compared
