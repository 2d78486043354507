SELECT row_no, n[1] AS unit_price, n[2] AS quantity, n[3] AS amount_raw,
       n[4] AS ship_promise_days, n[5] AS delivery_promise_days
FROM (
    SELECT row_no,
           [regexp_replace(unit_price, '[¥,元]', '', 'g'), quantity, amount, ship_promise_days, delivery_promise_days] AS cells,
           [regexp_replace(c, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR c IN cells] AS texts,
           [CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(t AS DOUBLE))
                 THEN try_cast(t AS DOUBLE) END
            FOR t IN texts] AS n
    FROM order_sheet
)
