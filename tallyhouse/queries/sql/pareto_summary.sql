-- uses: product_pareto
SELECT count(*) AS products, least(15, count(*)) AS top_n,
       first(product_name ORDER BY gmv_rank) AS top_product, first(gmv_share ORDER BY gmv_rank) AS top1_share,
       sum(gmv_share) FILTER (gmv_rank <= 15) AS top_n_share,
       min(gmv_rank) FILTER (round(cumulative_share, 12) >= 0.8) AS products_for_80_percent,
       coalesce(products_for_80_percent <= 15, false) AS reached_in_top
FROM product_pareto HAVING count(*) > 0
