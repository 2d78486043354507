-- uses: sku_exceptions
SELECT *, sold_skus / nullif(on_sale_skus, 0) AS sell_through_rate
FROM (
    SELECT (SELECT count(*) FROM on_sale_ids) AS on_sale_skus, (SELECT count(*) FROM ordered_ids) AS skus_in_orders,
           (SELECT count(*) FROM (FROM on_sale_ids INTERSECT FROM ordered_ids)) AS sold_skus,
           count(*) FILTER (finding = 'unsold') AS unsold_skus,
           count(*) FILTER (finding = 'unregistered') AS unregistered_skus
    FROM sku_exceptions
)
