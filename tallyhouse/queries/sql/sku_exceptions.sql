-- uses: on_sale_ids, ordered_ids
SELECT product_id, 'unsold' AS finding FROM (FROM on_sale_ids EXCEPT FROM ordered_ids)
UNION ALL
SELECT product_id, 'unregistered' FROM (FROM ordered_ids EXCEPT FROM on_sale_ids)
