-- uses: valid_lines
WITH brands AS (
    SELECT regexp_replace(product_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS id,
           nullif(regexp_replace(brand, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS brand
    FROM product_master QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
), labelled(dimension, label, row_no, value) AS (
    SELECT 'channel', channel, row_no, amount FROM valid_lines
    UNION ALL SELECT 'category', category, row_no, amount FROM valid_lines
    UNION ALL SELECT 'month', strftime(order_ts, '%Y-%m'), row_no, amount FROM valid_lines WHERE order_ts IS NOT NULL
    UNION ALL SELECT 'brand', coalesce(brand, '未知'), row_no, amount FROM valid_lines LEFT JOIN brands ON id = product_id
    UNION ALL
    SELECT 'refund_reason', coalesce(refund_reason, '未知'), row_no, abs(amount) FROM upload_clean_lines WHERE status = '已退款'
)
SELECT dimension, label,
       row_number() OVER (PARTITION BY dimension ORDER BY round(coalesce(sum(value), 0), 2) DESC, min(row_no)) AS amount_rank,
       count(*) AS line_count, coalesce(sum(value), 0) AS amount
FROM labelled GROUP BY dimension, label QUALIFY dimension <> 'brand' OR amount_rank <= 10
