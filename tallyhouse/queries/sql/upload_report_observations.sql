-- uses: upload_breakdowns
WITH everything AS (
    SELECT nullif(sum(amount), 0) FROM valid_lines
), buyers AS (
    SELECT count(DISTINCT order_id) AS placed, sum(amount) AS spend,
           row_number() OVER (ORDER BY sum(amount) DESC) <= greatest(1, round_even(count(*) OVER () / 10, 0)) AS top
    FROM valid_lines WHERE user_id <> '未知' GROUP BY user_id
), shares AS (
    SELECT dimension, label, amount_rank, amount / (FROM everything) AS share FROM upload_breakdowns
)
SELECT (SELECT label FROM shares WHERE dimension = 'channel' AND amount_rank = 1) AS top_channel,
       (SELECT share FROM shares WHERE dimension = 'channel' AND amount_rank = 1) AS top_channel_share,
       (SELECT label FROM shares WHERE dimension = 'category' AND amount_rank = 1) AS top_category,
       (SELECT share FROM shares WHERE dimension = 'category' AND amount_rank = 1) AS top_category_share,
       (SELECT sum(share) FROM shares WHERE dimension = 'category' AND amount_rank <= 3) AS top3_category_share,
       (SELECT label FROM shares WHERE dimension = 'month' AND amount_rank = 1) AS peak_month,
       count(*) AS customers, avg((placed >= 2)::INTEGER) AS repeat_rate, avg(placed) AS orders_per_customer,
       count(*) FILTER (top) AS top_customers, sum(spend) FILTER (top) / (FROM everything) AS top_customer_share
FROM buyers
