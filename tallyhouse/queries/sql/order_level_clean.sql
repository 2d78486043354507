SELECT row_no, texts[1] AS order_id, amounts[1] AS order_amount, amounts[2] AS paid_amount, times[1] AS order_ts,
       texts[2] AS province, times[2] AS pay_ts, amounts[3] AS refund_amount
FROM (
    SELECT row_no,
           [regexp_replace(c, '[¥,元]', '', 'g') FOR c IN [order_amount, paid_amount, refund_amount]] AS money,
           [nullif(regexp_replace(c, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
            FOR c IN [order_id, province, order_ts, pay_ts] || money] AS texts,
           [CASE WHEN t LIKE '0000%' THEN NULL
                 WHEN regexp_full_match(t, '\d{8}') THEN try_strptime(t, '%Y%m%d')
                 WHEN regexp_full_match(t, '\d{4}(-\d\d?-|/\d\d?/)\d\d?([ T]\d\d?:\d\d(:\d\d)?)?')
                 THEN try_strptime(translate(t, '/T', '- '), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
                 WHEN regexp_full_match(t, '\d{5}(\.\d+)?') AND try_cast(t AS DOUBLE) > 40000 AND try_cast(t AS DOUBLE) < 60000
                 THEN TIMESTAMP '1899-12-30' + to_days(try_cast(t[:5] AS INTEGER)) END FOR t IN texts[3:4]] AS times,
           [CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(t AS DOUBLE))
                 THEN try_cast(t AS DOUBLE) END
            FOR t IN texts[5:7]] AS amounts
    FROM platform_orders
)
QUALIFY row_no = min(row_no) OVER (PARTITION BY texts[1])
