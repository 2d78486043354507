-- uses: traffic_channel_quality, upload_channel_refunds
SELECT *, gmv_share - exposure_share AS share_gap
FROM (
    SELECT t.* EXCLUDE (gmv, gmv_share, share_gap), coalesce(u.gmv, 0) AS gmv,
           coalesce(u.gmv, 0) / (SELECT nullif(sum(gmv), 0) FROM upload_channel_refunds) AS gmv_share
    FROM traffic_channel_quality t LEFT JOIN upload_channel_refunds u USING (channel)
)
