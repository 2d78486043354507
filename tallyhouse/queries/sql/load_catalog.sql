SELECT row_no, product_id, product_name, category, brand,
       CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(t AS DOUBLE))
            THEN try_cast(t AS DOUBLE) END AS unit_price,
       sale_status, received_at
FROM (SELECT *, regexp_replace(unit_price, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS t FROM product_master)
