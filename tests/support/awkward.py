"""Generate a small random warehouse dataset with a high density of edge cases.

Keys are skewed: a third of the rows share one item and a third share one client. Timestamps repeat
and fall on every boundary the jobs depend on. All names, addresses, numbers and malformed lines
are synthetic test data.
"""

import random
from datetime import timedelta
from decimal import Decimal

from tests.support.tables import parse_ts

DAYS = [
    "2023-02-01",
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-03-31",
    "2024-06-30",
    "2024-07-01",
    "2024-09-30",
    "2024-10-01",
    "2024-10-27",
    "2024-12-01",
    "2024-12-31",
    *(f"2024-11-{day:02d}" for day in range(1, 13)),
]
TIME_OFFSETS = [
    timedelta(minutes=minutes, microseconds=micros)
    for minutes in (0, 10, 60, 120, 150, 240, 1410, 1440)
    for micros in (-1, 0, 0, 0, 1)
]
ARRIVAL_DELAYS = [
    timedelta(hours=hours) for hours in (0, 0, 0, 0, 1, 24, 72, 96, 2000, -30, -3000)
]
GOODS_IDS = [-5, 0, 1, 2, 3, 4, 5, 6, 7, 2**40]
CLIENT_IDS = [-3, *range(1, 25), 2**35]
NAMES = [
    "Ann Lee",
    " ANN LEE ",
    "Ann  Lee",
    "Ann Le",
    "Ann Lea",
    "Ann\tLee",
    "Ann Lee ",
    "Иван Петров",
    "ИВАН ПЕТРОВ",
    "Иван Петрова",
    "Zoé",
    "Zoé",
    "Guest",
    "guest",
    "x",
]
PHONES = [None, "", "none", "000-00", "+999 111-22", "99911122", "+999 333", "(4)4"]
EMAILS = [
    None,
    "",
    " ",
    "desk@office.test",
    " DESK@office.test",
    "a@post.example",
    "44",
]
PRICES = [
    Decimal(text) for text in ("0.00", "0.01", "1.50", "1.50", "19.99", "99999999.99")
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value, null_rate=0.04):
        return None if rng.random() < null_rate else value

    def random_ts():
        return parse_ts(choice(DAYS)) + choice(TIME_OFFSETS)

    def random_arrival_ts(ts):
        return (ts or random_ts()) + choice(ARRIVAL_DELAYS)

    def random_goods_id():
        return 1 if rng.random() < 1 / 3 else choice(GOODS_IDS * 3 + [404])

    def random_client_id():
        return 1 if rng.random() < 1 / 3 else choice([*CLIENT_IDS, 404, 2**35 + 1])

    def random_qty():
        return choice([1, 1, 2, 3, 5, 8, 13] * 4 + [400, 0, -2])

    def random_name():
        return choice(NAMES) + choice(["", "", " ", str(rng.randrange(40))])

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 8) + rows[:1] * 3

    def generate_events(make_row, count):
        return [
            (*make_row(n, ts), random_arrival_ts(ts))
            for n in range(count)
            for ts in [maybe_null(random_ts())]
        ]

    order_lines = []
    for order_id in rng.sample(range(1, 400), 300):
        client_id, ts = random_client_id(), random_ts()
        basket = [
            (random_goods_id(), random_qty()) for _ in range(choice([1, 2, 3, 12]))
        ]
        if rng.random() < 0.25:
            client_id, basket, ts = (
                1,
                [(1, 2)],
                parse_ts(choice(DAYS[:3])) + choice(TIME_OFFSETS),
            )
        for line_no, (goods_id, units) in enumerate(basket, choice([1] * 20 + [0, 2])):
            client_id, ts = (
                (random_client_id(), random_ts())
                if rng.random() < 0.02
                else (client_id, ts)
            )
            line = (
                order_id,
                line_no,
                client_id,
                ts,
                goods_id,
                units,
                choice(PRICES),
                random_arrival_ts(ts),
            )
            order_lines.append(line)

    order_requests = []
    for order_id in range(380, 560):
        header = [order_id, random_client_id(), random_ts()]
        for _ in range(choice([1, 2, 3, 6])):
            row = [
                maybe_null(value, 0.015)
                for value in (*header, random_goods_id(), random_qty())
            ]
            order_requests.append((*row, random_arrival_ts(header[2])))

    def make_order_message(message_id, ts):
        entries = [
            maybe_null((maybe_null(random_goods_id()), maybe_null(random_qty())))
            for _ in range(choice([0, 1, 1, 2, 2, 3]))
        ]
        return (
            message_id,
            maybe_null(rng.randrange(390, 480)),
            maybe_null(random_client_id()),
            ts,
            maybe_null(entries),
        )

    def make_delivery_line():
        formatted_ts = random_ts().strftime(
            choice(["%Y-%m-%d %H:%M:%S", "%d.%m.%Y %H:%M"])
        )
        fields = [
            rng.randrange(280, 400),
            formatted_ts,
            random_goods_id(),
            random_qty(),
            choice(["4.50", "0,07", ""]),
        ]
        if rng.random() < 0.25:
            fields[rng.randrange(5)] = choice(
                ["", "3 pcs", "9" * 19, "30.02.2025 10:00", "1;2"]
            )
        return choice(
            [choice([";", " ; "]).join(map(str, fields))] * 12
            + [None, " ", "receipt_id;ts"]
        )

    def make_goods_update(update_id, ts):
        values = [
            choice(NAMES),
            choice(["tools", "paint"]),
            rng.randrange(5),
            choice(PRICES),
        ]
        operation = choice(["set"] * 8 + ["delete", "SET", None])
        return (
            update_id,
            maybe_null(random_goods_id()),
            ts,
            operation,
            *(maybe_null(value, 0.5) for value in values),
        )

    def make_receipt(receipt_id, ts):
        return (
            receipt_id,
            ts,
            maybe_null(random_goods_id()),
            maybe_null(random_qty() * 4),
            maybe_null(choice(PRICES), 0.2),
        )

    def make_client_request(request_id, ts):
        return (
            request_id,
            ts,
            choice([random_name()] * 10 + [None, "", "  "]),
            choice(EMAILS),
            choice(PHONES),
        )

    def random_contact(options):
        return choice(options + [None] * 12)

    categories = [None, "", "tools", "Tools", "канцтовары"]
    return {
        "persons": [
            (
                c,
                random_name(),
                random_contact(EMAILS),
                random_contact(PHONES),
                maybe_null(random_ts()),
            )
            for c in CLIENT_IDS
        ],
        "goods": [
            (
                goods_id,
                random_name(),
                choice(categories),
                choice([None, 0, 7, 7, 90, 10**6]),
                choice(PRICES),
            )
            for goods_id in [*GOODS_IDS, 50, 51]
        ],
        "storage_bays": [
            (
                bay,
                maybe_null(10**bay, 0.2),
                random_ts().date(),
                maybe_null(random_ts().date(), 0.5),
            )
            for bay in range(8)
        ],
        "order_lines": order_lines,
        "receipts": add_duplicates(
            [(-1, parse_ts(DAYS[0]), 50, 9, None), *generate_events(make_receipt, 300)]
        ),
        "stock_counts": [
            (
                n,
                maybe_null(random_goods_id()),
                maybe_null(random_ts()),
                maybe_null(choice([-1, 0, 30, 90, 700])),
            )
            for n in range(200)
        ],
        "stock_probes": [
            (n, maybe_null(random_goods_id()), maybe_null(random_ts()))
            for n in range(300)
        ],
        "client_requests": add_duplicates(generate_events(make_client_request, 200)),
        "order_requests": add_duplicates(order_requests),
        "order_messages": generate_events(make_order_message, 200),
        "delivery_lines": [
            (n, f"dock{n // 50}.csv", make_delivery_line(), random_ts())
            for n in range(200)
        ],
        "goods_updates": add_duplicates(generate_events(make_goods_update, 200)),
    }
