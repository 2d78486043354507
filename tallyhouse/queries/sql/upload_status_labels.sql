-- uses: upload_cells
SELECT row_no, coalesce(label, wording) AS status, label IS NOT NULL AS recognised
FROM (
    SELECT row_no, status AS wording,
           CASE WHEN regexp_matches(lower(status), '退款|已退|refund') THEN '已退款'
                WHEN regexp_matches(lower(status), '未付款|未支付|待付款|待支付|unpaid|pending payment') THEN '待付款'
                WHEN regexp_matches(lower(status), '取消|作废|关闭|cancel|void') THEN '已取消'
                WHEN regexp_matches(lower(status), '完成|成功|已付款|已支付|已发货|已签收|complete|success|paid|shipped|delivered')
                  OR status IS NULL THEN '已完成' END AS label
    FROM upload_cells
)
