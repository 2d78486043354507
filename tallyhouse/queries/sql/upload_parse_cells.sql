-- uses: upload_cells
SELECT row_no, coalesce(order_id, '导入行-' || row_no) AS order_id, n[1] AS unit_price, n[2] AS quantity,
       coalesce(n[3], n[1] * n[2]) AS stated_amount, n[4] AS ship_promise_days, n[5] AS delivery_promise_days,
       times[1] AS order_ts, times[2] AS ship_ts, times[3] AS delivered_ts
FROM (
    SELECT row_no, order_id,
           [regexp_replace(c, '[\s\v\x85\pZ¥￥$€£,元天]', '', 'g')
            FOR c IN [unit_price, quantity, amount, ship_promise_days, delivery_promise_days]] AS texts,
           [CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(t AS DOUBLE))
                 THEN try_cast(t AS DOUBLE) END
            FOR t IN texts] AS n,
           [regexp_extract(regexp_replace(c, '^(\d{4})(\d\d)(\d\d)$', '\1-\2-\3'),
                           '^(\d{4})[-/](\d\d?)[-/](\d\d?)(?:[ T](\d\d?):(\d\d?)(?::(\d\d?))?)?',
                           ['y', 'm', 'd', 'h', 'i', 's'])
            FOR c IN [order_ts, ship_ts, delivered_ts]] AS parts,
           [CASE WHEN p.y > '0000' THEN try_strptime(
                     concat_ws(' ', p.y, p.m, p.d, lpad(p.h, 2, '0'), lpad(p.i, 2, '0'), lpad(p.s, 2, '0')),
                     '%Y %m %d %H %M %S') END
            FOR p IN parts] AS times
    FROM upload_cells
)
