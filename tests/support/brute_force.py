"""Brute-force reference implementations of jobs that are hard to express in SQL."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

from stockflow.definitions import definition
from tests.support.tables import query


def is_within_one_edit(a, b):
    shorter, longer = sorted([a, b], key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def near_duplicate_names(data_dir):
    def load_normalized_names(sql):
        normalized = {
            (id_, (name or "").strip(" ").lower()) for id_, name in query(data_dir, sql)
        }
        return [(id_, key) for id_, key in normalized if key]

    clients = load_normalized_names("SELECT client_id, name FROM persons")
    registered_names = {key for _, key in clients}
    return [
        (request_id, client_id, request_name, client_name)
        for request_id, request_name in load_normalized_names(
            "SELECT request_id, name FROM client_requests"
        )
        for client_id, client_name in clients
        if request_name not in registered_names
        and is_within_one_edit(request_name, client_name)
    ]


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def merge_duplicate_clients(data_dir):
    edges = []
    for client_id, email, phone in query(
        data_dir, "SELECT client_id, email, phone FROM persons"
    ):
        normalized_email = (email or "").strip(" ").lower()
        phone_digits = "".join(char for char in phone or "" if char in "0123456789")
        edges.append(
            (client_id, f"email {normalized_email}" if normalized_email else client_id)
        )
        edges.append(
            (
                client_id,
                f"phone {phone_digits}" if phone_digits.strip("0") else client_id,
            )
        )
    orders_by_client = defaultdict(set)
    for client_id, order_id in query(
        data_dir, "SELECT client_id, order_id FROM order_lines"
    ):
        orders_by_client[client_id].add(order_id)
    groups = [
        [node for node in group if isinstance(node, int)]
        for group in find_connected_components(edges)
    ]
    return [
        (
            client_id,
            min(group),
            len(group),
            len(set().union(*(orders_by_client[member] for member in group))),
        )
        for group in groups
        for client_id in group
    ]


def gate_orders_on_stock(data_dir):
    counts_sql = (
        "SELECT goods_id, units FROM stock_counts WHERE ts NOTNULL AND units >= 0"
    )
    stock = Counter(dict(query(data_dir, f"{counts_sql} ORDER BY ts, count_id")))
    demand_by_order = defaultdict(Counter)
    requests_sql = (
        "SELECT order_id, goods_id, qty, ts FROM order_requests ORDER BY ts, order_id"
    )
    for order_id, item, qty, ts in query(data_dir, requests_sql):
        if None not in (order_id, item, qty, ts) and qty > 0:
            demand_by_order[order_id][item] += qty
    decisions = []
    for order_id, demand in demand_by_order.items():
        shortage_item = min(
            (item for item in demand if demand[item] > stock[item]), default=None
        )
        if shortage_item is None:
            stock.subtract(demand)
        decisions.append(
            (order_id, demand.total(), shortage_item is None, shortage_item)
        )
    return decisions


def gate_lines_on_stock(data_dir):
    movements_sql = f"""
        SELECT ref_id, line_no, goods_id, ts, units_delta FROM ({definition("movements")})
        ORDER BY ts, kind, ref_id, line_no
    """
    stock, rejected_lines = Counter(), []
    for order_id, line_no, item, ts, units_delta in query(data_dir, movements_sql):
        if stock[item] + units_delta < 0:
            rejected_lines.append(
                (order_id, line_no, item, ts, -units_delta, stock[item])
            )
        else:
            stock[item] += units_delta
    return rejected_lines


def _get_members_by_item(data_dir, member_col):
    sql = f"SELECT goods_id, list({member_col}) FROM order_lines GROUP BY 1 ORDER BY 1"
    return {item: set(members) for item, members in query(data_dir, sql)}


def frequent_baskets(data_dir, min_orders=20):
    orders_by_item = _get_members_by_item(data_dir, "order_id")
    level, frequent_itemsets = {
        (item,): order_ids for item, order_ids in orders_by_item.items()
    }, {}
    while level:
        level = {
            (*items, item): shared_orders
            for items, order_ids in level.items()
            for item in orders_by_item
            if item > items[-1]
            and len(shared_orders := order_ids & orders_by_item[item]) >= min_orders
        }
        frequent_itemsets.update(level)
    return [
        (
            list(items),
            len(items),
            len(order_ids),
            not any(set(items) < set(other) for other in frequent_itemsets),
        )
        for items, order_ids in frequent_itemsets.items()
    ]


def similar_goods(data_dir):
    buyers = {
        k: v
        for k, v in _get_members_by_item(data_dir, "client_id").items()
        if len(v) >= 5
    }
    return [
        (a, b, len(buyers[a] & buyers[b]), float(similarity))
        for a, b in combinations(buyers, 2)
        for similarity in [
            Fraction(len(buyers[a] & buyers[b]), len(buyers[a] | buyers[b]))
        ]
        if similarity >= Fraction(2, 5)
    ]


def simulate_restocking(data_dir):
    sales_sql = "SELECT goods_id, ts::DATE, sum(qty) FROM order_lines WHERE qty > 0 GROUP BY ALL"
    demand = Counter(
        {(item, day): units for item, day, units in query(data_dir, sales_sql)}
    )
    days = [date(2024, 1, 1) + timedelta(n) for n in range(366)]
    totals = {(cover_days, day): [0] * 5 for cover_days in (21, 35, 56) for day in days}
    for item, volume in query(
        data_dir, "SELECT goods_id, coalesce(unit_volume, 0) FROM goods"
    ):
        for cover_days, day in totals:
            trailing_demand = sum(
                demand[item, day - timedelta(n)] for n in range(1, 92)
            )
            target_stock = (cover_days * trailing_demand + 90) // 91
            daily_demand = demand[item, day]
            if day == days[0]:
                stock, purchases = target_stock, {}
            stock += purchases.pop(day - timedelta(14), 0)
            purchases[day] = max(target_stock - stock - sum(purchases.values()), 0) * (
                day.weekday() == 0
            )
            fulfilled = min(stock, daily_demand)
            stock -= fulfilled
            item_metrics = (
                purchases[day],
                fulfilled,
                daily_demand - fulfilled,
                stock,
                stock * volume,
            )
            totals[cover_days, day] = list(
                map(sum, zip(totals[cover_days, day], item_metrics))
            )
    return [(*key, *metrics) for key, metrics in totals.items()]
