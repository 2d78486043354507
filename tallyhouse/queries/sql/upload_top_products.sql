-- uses: valid_lines
SELECT *, sum(gmv) OVER (ORDER BY gmv_rank) / nullif(sum(gmv) OVER (), 0) AS cumulative_share
FROM (
    SELECT lower(regexp_replace(product_name, '[\s\v\x85\pZ]', '', 'g')) AS product_key,
           first(product_name ORDER BY row_no) AS product_name,
           row_number() OVER (ORDER BY round(sum(amount), 2) DESC, min(row_no)) AS gmv_rank,
           sum(amount) AS gmv, count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0) AS quantity
    FROM valid_lines GROUP BY product_key
)
QUALIFY gmv_rank <= 15
