-- uses: channel_gmv, category_gmv, traffic_channel_quality, rfm_segments
WITH converting AS (
    FROM traffic_channel_quality WHERE channel <> '未知' AND order_rate IS NOT NULL
), candidates(finding, subject, score, direction) AS (
    SELECT 'top_channel', channel, gmv_share, 1 FROM channel_gmv
    UNION ALL SELECT 'best_aov_channel', channel, aov, 1 FROM channel_gmv
    UNION ALL SELECT 'top_category', category, gmv_share, 1 FROM category_gmv
    UNION ALL SELECT 'lowest_category', category, gmv_share, -1 FROM category_gmv
    UNION ALL SELECT 'top3_categories', NULL, sum(gmv_share), 1 FROM category_gmv WHERE gmv_rank <= 3
    UNION ALL SELECT 'best_conversion', channel, order_rate, 1 FROM converting
    UNION ALL SELECT 'worst_conversion', channel, order_rate, -1 FROM converting
    UNION ALL SELECT 'widest_gap', channel, share_gap, 1 FROM converting
    UNION ALL SELECT 'top_segment', segment, gmv_share, 1 FROM rfm_segments
    UNION ALL SELECT 'longest_recency', segment, mean_recency_days, 1 FROM rfm_segments
    UNION ALL SELECT 'highest_frequency', segment, mean_frequency, 1 FROM rfm_segments
    UNION ALL SELECT 'highest_monetary', segment, mean_monetary, 1 FROM rfm_segments
)
SELECT finding, subject, score FROM candidates WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY finding ORDER BY round(score * direction, 9) DESC, subject) = 1
