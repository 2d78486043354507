SELECT parsed::DATE AS day, coalesce(channel, '未知') AS channel,
       counts[1] AS exposure, counts[2] AS visitors, counts[3] AS carts, counts[4] AS orders
FROM (
    SELECT channel, regexp_replace(day, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS t,
           CASE WHEN t LIKE '0000%' THEN NULL
                WHEN regexp_full_match(t, '\d{8}') THEN try_strptime(t, '%Y%m%d')
                WHEN regexp_full_match(t, '\d{4}(-\d\d?-|/\d\d?/)\d\d?([ T]\d\d?:\d\d(:\d\d)?)?')
                THEN try_strptime(translate(t, '/T', '- '), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
                WHEN regexp_full_match(t, '\d{5}(\.\d+)?') AND try_cast(t AS DOUBLE) > 40000 AND try_cast(t AS DOUBLE) < 60000
                THEN TIMESTAMP '1899-12-30' + to_days(try_cast(t[:5] AS INTEGER)) END AS parsed,
           [regexp_replace(c, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR c IN [exposure, visitors, carts, orders]] AS texts,
           [CASE WHEN regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(c AS DOUBLE))
                 THEN try_cast(c AS DOUBLE) END
            FOR c IN texts] AS numbers,
           [coalesce(try_cast(trunc(n) AS BIGINT), 0) FOR n IN numbers] AS counts
    FROM traffic_counts
)
WHERE parsed IS NOT NULL
