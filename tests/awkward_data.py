"""Synthetic raw tables, deliberately far dirtier than real data: a hot order ID, many ties, and edge-case values."""

import random
from datetime import datetime, timedelta

from tallyhouse.sources.spellings import HEADER_ALIASES, get_field_aliases

IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

BLANKS = [None, None, "", " ", IDEOGRAPHIC_SPACE]
EDGE_CASE_NUMBERS = [
    *BLANKS,
    *[
        "0",
        "-0",
        "-2",
        "+3",
        "2.",
        ".5",
        "1e2",
        "1E-1",
        "1e999",
        "NaN",
        "inf",
        "19.9f",
        "0x10",
        "1.2.3",
        "１２",
    ],
    *[
        "1,299",
        "¥ 1,299.50",
        "8元",
        "¥",
        "$5",
        "€ 7",
        "2天",
        "1 2",
        f"{IDEOGRAPHIC_SPACE}4\t",
        f"6{NO_BREAK_SPACE}",
        "3\n",
    ],
]
EDGE_CASE_TIMES = [
    *BLANKS,
    *[
        "20240229",
        "20230229",
        "45444",
        "45444.38",
        "40000",
        "40000.5",
        "60000",
        "1234567",
        "2024-13-45",
        "待确认",
    ],
    *[
        "2024-03-10 02:30:00",
        "2024-11-03 1:30",
        "2024-06-01 24:00:00",
        "2024-06-01 10:00:60",
        "2024-06-01 9:5",
    ],
    *[
        "2024-06/01",
        "2024-06-01T09:05:00.000Z",
        "2024-06-01  09:05",
        "2024-06",
        "0000-01-01",
        "2024-06-011",
    ],
    *[
        "2024-12-31 23:59:59",
        "2025-01-01",
        f"{IDEOGRAPHIC_SPACE}2024/10/1{NO_BREAK_SPACE}",
        "1969-12-31 23:00",
        "2100/1/1",
    ],
]
EDGE_CASE_LABELS = [
    *BLANKS,
    "未知",
    "ａ",
    "🎁",
    " padded ",
    'say "hi", twice\r\nor\nnot \\',
    "#1",
]
STATUSES = [*["已完成"] * 8, "已发货", "已退款", "已退款", "已取消"]
EDGE_CASE_STATUSES = [
    *BLANKS,
    "已退款 ",
    "Cancelled",
    "退款成功",
    "UNPAID",
    "Paid",
    "on Hold",
    "未支付已关闭",
    "待付款",
]


def tables(seed=7, size=900):
    rng = random.Random(seed)

    def sample_value(typical_values, edge_cases, edge_case_rate=0.15):
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else typical_values
        )

    def random_timestamp():
        return datetime(2024, 8, 1) + timedelta(hours=rng.randrange(24 * 240))

    def to_raw_timestamp(ts):
        formatted = [
            f"{ts:%Y-%m-%d %H:%M:%S}",
            f"{ts.year}/{ts.month}/{ts.day} {ts.hour}:00",
            f"{ts:%Y%m%d}",
        ]
        return sample_value([*formatted, ts.isoformat()], EDGE_CASE_TIMES)

    def random_order_id():
        regular_id = sample_value(
            [f"{rng.randrange(size * 2):06d}"], [*BLANKS, " 000001"], 0.05
        )
        return sample_value([regular_id], ["hot"], 1 / 3)

    def random_product_id():
        return sample_value(
            [f"P{int(rng.random() ** 2 * 40)}"], [*EDGE_CASE_LABELS, "p1", " P2"], 0.08
        )

    def make_order():
        order_ts = random_timestamp()
        ship_ts = order_ts + timedelta(hours=rng.randrange(-30, 120))
        model = rng.randrange(400)
        return {
            "order_id": random_order_id(),
            "order_ts": to_raw_timestamp(order_ts),
            "channel": sample_value(
                ["岚禾商城", "Vornle Mall", "雀屿购", "萤汀直播"], EDGE_CASE_LABELS
            ),
            "product_id": random_product_id(),
            "product_name": sample_value(
                [f"Café {model}", f"CAFÉ{model}", f"café{IDEOGRAPHIC_SPACE}{model} "],
                BLANKS,
                0.05,
            ),
            "unit_price": sample_value(["10", "20", "19.90"], EDGE_CASE_NUMBERS),
            "quantity": sample_value(["1", "1", "2"], EDGE_CASE_NUMBERS),
            "amount": sample_value(
                ["10", "10.01", "20", "20.02", "39.8"], EDGE_CASE_NUMBERS
            ),
            "user_id": sample_value(
                [f"U{rng.randrange(size // 5)}"] * 4 + ["bulk"], EDGE_CASE_LABELS, 0.08
            ),
            "province": sample_value(
                ["岚川省", "澜屿省", "沅浦市", "霁原省"], EDGE_CASE_LABELS
            ),
            "status": sample_value(STATUSES, EDGE_CASE_STATUSES),
            "category": sample_value(["tea", "tools", "toys"], EDGE_CASE_LABELS),
            "ship_promise_days": sample_value(["2", "3"], EDGE_CASE_NUMBERS),
            "carrier": sample_value(["Swift", "Snail"], EDGE_CASE_LABELS),
            "delivery_promise_days": sample_value(["3", "5"], EDGE_CASE_NUMBERS),
            "ship_ts": to_raw_timestamp(ship_ts),
            "delivered_ts": to_raw_timestamp(
                ship_ts + timedelta(hours=rng.randrange(-30, 200))
            ),
            "refund_reason": sample_value(
                [None, "too slow", "broken"], EDGE_CASE_LABELS, 0.4
            ),
        }

    def make_platform_order():
        order_ts = random_timestamp()
        return {
            **make_order(),
            "order_amount": sample_value(["100", "80.5"], EDGE_CASE_NUMBERS),
            "paid_amount": sample_value(["0", "80.5"], EDGE_CASE_NUMBERS),
            "refund_amount": sample_value(["0", "0", "5"], EDGE_CASE_NUMBERS),
            "order_ts": to_raw_timestamp(order_ts),
            "pay_ts": to_raw_timestamp(
                order_ts + timedelta(seconds=rng.randrange(-600, 90_000))
            ),
        }

    def make_traffic_row():
        edge_case_counts = [
            *EDGE_CASE_NUMBERS,
            "14.6",
            "-2.5",
            "1e30",
            "9223372036854775808",
        ]
        counts = {
            stage: sample_value([str(rng.randrange(50))], edge_case_counts)
            for stage in ("exposure", "visitors", "carts", "orders")
        }
        return {
            "day": to_raw_timestamp(random_timestamp()),
            "channel": sample_value(
                ["岚禾商城", "雀屿购", "ads only"], EDGE_CASE_LABELS
            ),
            **counts,
        }

    def make_product():
        brand = sample_value([f"Brand {rng.randrange(16)}"], EDGE_CASE_LABELS)
        return {
            **make_order(),
            "brand": brand,
            "sale_status": rng.choice(["在售", "在售", "在售 ", "停售", None]),
        }

    def make_upload_line():
        return {
            **make_order(),
            "order_id": sample_value(
                [f"L{rng.randrange(size // 4)}"], [*BLANKS, "导入行-3"], 0.05
            ),
        }

    def make_table(row_factory, num_rows):
        rows = [row_factory() for _ in range(num_rows)]
        rows += rng.sample(rows, num_rows // 10)
        row_numbers = rng.sample(range(1, len(rows) * 3 + 1), len(rows))
        return [
            {**row, "row_no": row_no, "received_at": random_timestamp()}
            for row, row_no in zip(rows, row_numbers)
        ]

    return {
        "order_sheet": make_table(make_order, size),
        "platform_orders": make_table(make_platform_order, size),
        "upload_lines": make_table(make_upload_line, size),
        "traffic_counts": make_table(make_traffic_row, size),
        "product_master": make_table(make_product, size // 12),
    }


def file_tables():
    """Return handwritten files and header aliases covering edge cases in decoding, quoting and header matching."""
    detail_header = (
        "订单号,日期,渠道,商品ID,商品名称,单价,数量,金额,用户ID,收货省份,订单状态"
    )
    record = "007,2024-01-05,shop,P1,Kettle,10,2,20,U1,North,已完成"
    order_level_csv = "订单编号 ,总金额,买家实际支付金额, 订单创建时间\r\n A1 ,100,90,2020/02/01 10:00\r\nA1,5,5,\r\n,¥7,,\r\n"
    long_value = '"' + 'quoted "", and\r\nbroken ' * 4_000 + '"'
    texts = [
        *[
            "",
            "\n",
            "\N{BOM}",
            detail_header,
            f"{detail_header}\n",
            f"\N{BOM}\r\n\n{detail_header}\r\n\r\n{record}\r\n{record}",
            order_level_csv,
        ],
        f'{detail_header},渠道,备注,商品品类\n{record},second,x,tea,surplus\n008,"",,\n,,,\n""\n \n{long_value},5" pan,"a"\n',
        f'{detail_header}\n{record}\n009,"never closed\n,x',
        "\n".join([detail_header, *[f"{i % 700}{record}" for i in range(2_500)]]),
        "订单号,订单编号,总金额,实付金额,下单时间\n1,1,1,1,1",
        f"{detail_header.replace('渠道', '渠道 ')}\n{record}",
        'Order_ID;"Price; net";Unit-Price;QTY;;"a\nb"\n1;x;€ 2;3\n',
        "order no\t金额（元）\tStatus\n1\tn/a\tpaid\n\n2\t\n",
        "order id,total;x\n1,--\n2\n",
        "order id,total,Amount\n1,2,3",
        "order id,price\n1,2",
        "\norder id,total\n1,2",
    ]
    contents = [text.encode() for text in texts]
    contents += [
        f"\N{BOM}{order_level_csv}".encode("gb18030"),
        f"{detail_header}\n{record}".encode("gb18030"),
        order_level_csv.encode("utf-16"),
    ]
    files = [("orders.CSV", content) for content in contents] + [
        ("orders.csv.txt", order_level_csv.encode())
    ]
    aliases = [
        {"header": header, "profile": profile, "field": field}
        for profile, fields in HEADER_ALIASES.items()
        for field in fields
        for header in get_field_aliases(profile, field)
    ]
    return {
        "order_files": [
            {"file_id": file_id, "file_name": name, "content": content}
            for file_id, (name, content) in enumerate(files)
        ],
        "header_aliases": [
            *aliases,
            {"header": "STATUS", "profile": "upload", "field": "channel"},
        ],
    }
