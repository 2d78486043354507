SELECT DISTINCT product_id FROM product_master WHERE sale_status = '在售' AND product_id IS NOT NULL
