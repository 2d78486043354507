-- uses: load_catalog
SELECT product_id, row_no, product_name, category, brand, unit_price, sale_status,
       count(*) OVER (PARTITION BY product_id) AS listings
FROM load_catalog
WHERE product_id IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY product_id)
