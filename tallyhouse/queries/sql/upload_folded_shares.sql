-- uses: upload_breakdowns
WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY dimension) > 6 AND amount_rank > 5 AS folded
    FROM upload_breakdowns WHERE dimension IN ('channel', 'category') AND round(amount, 2) > 0
), slices AS (
    SELECT dimension, if(folded, 6, amount_rank)::INTEGER AS slice_no, if(folded, '其他', placed.label) AS label,
           count(*) AS members, sum(amount) AS gmv
    FROM placed GROUP BY ALL
)
SELECT *, gmv / sum(gmv) OVER (PARTITION BY dimension) AS share FROM slices
