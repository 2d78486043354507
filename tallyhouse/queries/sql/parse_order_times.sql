SELECT row_no, times[1] AS order_ts, times[2] AS ship_ts, times[3] AS delivered_ts,
       strftime(times[1], '%Y-%m') AS order_month,
       floor((epoch(times[2]) - epoch(times[1])) / 86400)::BIGINT AS ship_lag_days,
       floor((epoch(times[3]) - epoch(times[2])) / 86400)::BIGINT AS delivery_lag_days
FROM (
    SELECT row_no,
           [regexp_replace(c, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR c IN [order_ts, ship_ts, delivered_ts]] AS texts,
           [CASE WHEN t LIKE '0000%' THEN NULL
                 WHEN regexp_full_match(t, '\d{8}') THEN try_strptime(t, '%Y%m%d')
                 WHEN regexp_full_match(t, '\d{4}(-\d\d?-|/\d\d?/)\d\d?([ T]\d\d?:\d\d(:\d\d)?)?')
                 THEN try_strptime(translate(t, '/T', '- '), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
                 WHEN regexp_full_match(t, '\d{5}(\.\d+)?') AND try_cast(t AS DOUBLE) > 40000 AND try_cast(t AS DOUBLE) < 60000
                 THEN TIMESTAMP '1899-12-30' + to_days(try_cast(t[:5] AS INTEGER)) END FOR t IN texts] AS times
    FROM order_sheet
)
