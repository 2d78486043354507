"""Built-in header aliases, used when no alias table is provided."""

DETAIL = "detail"
ORDER_LEVEL = "order_level"
UPLOAD = "upload"
TRAFFIC = "traffic"
CATALOG = "catalog"

# Headers used by e-commerce platforms, by profile and field. Upload header matching ignores case, whitespace
# and punctuation, so each is listed in one form only.
HEADER_ALIASES = {
    DETAIL: {
        "order_id": ("订单号",),
        "order_ts": ("日期",),
        "channel": ("渠道",),
        "product_id": ("商品ID",),
        "product_name": ("商品名称",),
        "unit_price": ("单价",),
        "quantity": ("数量",),
        "amount": ("金额",),
        "user_id": ("用户ID",),
        "province": ("收货省份",),
        "status": ("订单状态",),
        "category": ("商品品类",),
        "ship_promise_days": ("承诺发货时效",),
        "carrier": ("物流商",),
        "delivery_promise_days": ("承诺送达时效",),
        "ship_ts": ("发货时间",),
        "delivered_ts": ("签收时间",),
        "refund_reason": ("退款原因",),
    },
    ORDER_LEVEL: {
        "order_id": ("订单号", "订单编号"),
        "order_amount": ("订单金额", "总金额"),
        "paid_amount": ("实付金额", "买家实际支付金额"),
        "order_ts": ("下单时间", "订单创建时间"),
        "province": ("收货省份", "收货地址"),
        "pay_ts": ("付款时间", "订单付款时间"),
        "refund_amount": ("退款金额",),
    },
    UPLOAD: {
        "order_id": (
            "订单号",
            "订单编号",
            "订单id",
            "平台订单号",
            "order id",
            "order no",
            "order number",
            "子订单号",
            "交易订单号",
        ),
        "order_ts": (
            "日期",
            "下单时间",
            "下单日期",
            "下单日期时间",
            "拍下时间",
            "订单时间",
            "订单日期",
            "创建时间",
            "订单创建时间",
            "付款时间",
            "支付时间",
            "支付日期",
            "order date",
            "order time",
            "created at",
        ),
        "channel": (
            "渠道",
            "销售渠道",
            "平台",
            "店铺平台",
            "店铺名称",
            "来源渠道",
            "channel",
            "platform",
        ),
        "product_id": ("商品id", "sku", "sku id", "商品编号", "货号"),
        "product_name": (
            "商品名称",
            "产品名称",
            "宝贝标题",
            "宝贝名称",
            "商品标题",
            "product",
            "product name",
        ),
        "unit_price": (
            "单价",
            "商品单价",
            "商品价格",
            "成交单价",
            "销售单价",
            "price",
            "unit price",
        ),
        "quantity": (
            "数量",
            "商品数量",
            "购买数量",
            "成交数量",
            "件数",
            "qty",
            "quantity",
        ),
        "amount": (
            "金额",
            "金额元",
            "实付金额",
            "实付金额元",
            "订单实付金额",
            "商品实付金额",
            "实付款",
            "实付款金额",
            "买家实付款",
            "支付金额",
            "支付金额元",
            "成交金额",
            "成交总额",
            "订单金额",
            "订单金额元",
            "商品金额",
            "商品总价",
            "销售额",
            "销售金额",
            "付款金额",
            "实收金额",
            "总金额",
            "实际支付金额",
            "买家实际支付金额",
            "amount",
            "total",
            "total amount",
            "payment amount",
        ),
        "user_id": (
            "用户id",
            "客户id",
            "买家id",
            "买家昵称",
            "买家账号",
            "用户编号",
            "客户编号",
            "会员id",
            "user id",
            "customer id",
        ),
        "province": ("收货省份", "省份", "收货地址", "收货地区", "province"),
        "status": (
            "订单状态",
            "状态",
            "交易状态",
            "订单交易状态",
            "售后状态",
            "status",
            "order status",
        ),
        "category": (
            "商品品类",
            "品类",
            "商品分类",
            "商品类目",
            "分类",
            "类目",
            "category",
        ),
        "ship_ts": ("发货时间", "发货日期", "出库时间", "shipping time", "ship date"),
        "delivered_ts": (
            "签收时间",
            "收货时间",
            "送达时间",
            "妥投时间",
            "delivery time",
            "sign date",
        ),
        "ship_promise_days": ("承诺发货时效", "发货时效", "承诺发货天数"),
        "delivery_promise_days": ("承诺送达时效", "送达时效", "承诺送达天数"),
        "carrier": ("物流商", "快递公司", "承运商", "快递名称", "物流公司", "carrier"),
        "refund_reason": ("退款原因", "退货退款原因", "售后原因", "refund reason"),
    },
    TRAFFIC: {
        "day": ("日期",),
        "channel": ("渠道",),
        "exposure": ("曝光数",),
        "visitors": ("访客数",),
        "carts": ("加购数",),
        "orders": ("下单数",),
    },
    CATALOG: {
        "product_id": ("商品ID",),
        "product_name": ("商品名称",),
        "category": ("品类",),
        "brand": ("品牌",),
        "unit_price": ("单价",),
        "sale_status": ("在售状态",),
    },
}


def get_field_aliases(profile: str, field: str) -> list[str]:
    """Return a field's header aliases, most common first. Its own name is included so that exports round-trip."""
    return [*HEADER_ALIASES[profile][field], field]
