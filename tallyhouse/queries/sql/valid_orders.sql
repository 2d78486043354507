-- uses: clean_orders
SELECT * FROM clean_orders WHERE is_valid AND amount IS NOT NULL
