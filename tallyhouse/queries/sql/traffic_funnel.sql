-- uses: load_traffic
SELECT *, visitors / nullif(exposure, 0) AS visit_rate, carts / nullif(visitors, 0) AS cart_rate,
       orders / nullif(visitors, 0) AS order_rate, carts / nullif(exposure, 0) AS carts_per_exposure,
       orders / nullif(exposure, 0) AS end_to_end_rate
FROM (
    SELECT coalesce(sum(exposure), 0)::BIGINT AS exposure, coalesce(sum(visitors), 0)::BIGINT AS visitors,
           coalesce(sum(carts), 0)::BIGINT AS carts, coalesce(sum(orders), 0)::BIGINT AS orders
    FROM load_traffic
)
