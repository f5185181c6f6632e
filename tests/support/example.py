"""A sample dataset small enough to verify by hand. All people and delivery lines are fictional."""

EXAMPLE_TABLES = {
    "goods": [(1, "bolt", "fasteners", 2, "1.50"), (2, "crate", None, 10, "20.00")],
    "persons": [(1, "Ann Lee", None, "+999 1", "01-01")],
    "storage_bays": [(1, 40, "01-01", None)],
    "client_requests": [
        (10, "01-01 09:00", " ANN LEE ", None, "999-2"),
        (11, "01-01 09:05", "Иван Петров", "ivan@post.example", "+999 3"),
        (12, "01-01 09:05", "иван петров", None, "(999)3"),
        (13, "01-01 09:10", None),
        (13, "01-01 09:10", None),
        (14, "01-01 09:00", " Bo Chen"),
    ],
    "receipts": [
        (1, "01-30 08:00", 1, 10, "1.00"),
        (1, "01-30 08:00", 1, 10, "1.00"),
        (2, "01-30 08:00", 2, 3, "12.00"),
        (7, None, 1, 5),
        (8, "01-30 08:00", 404, 5),
        (9, "01-30 08:00", 1, 0),
    ],
    "order_lines": [
        (100, 1, 1, "01-30 12:00", 1, 4, "1.50"),
        (100, 2, 1, "01-30 12:00", 2, 1, "20.00"),
        (103, 1, 1, "02-02 09:00", 1, 8, "1.50"),
    ],
    "order_requests": [
        (100, 1, "03-01 10:00", 1, 99),
        (201, 9, "03-01 10:00", 1, 1),
        (202, 1, "03-01 11:00", 1, 1),
        (202, 1, "03-01 11:00", 2, 0),
        (203, 1, "03-01 12:00", 2, 1),
        (203, 1, "03-01 12:00", 1, 2),
        (203, 1, "03-01 12:00", 1, 2),
        (204, 3, "03-02 09:00", 1, 1),
        (205, 1, "03-02 09:00", 404, 1),
        (206, 1, "03-02 09:00", 1, 1),
        (206, None, "03-02 09:00", 1, 1),
    ],
    "delivery_lines": [
        (1, "dock1.csv", "receipt_id;ts;goods_id;qty;unit_cost"),
        (2, "dock1.csv", "3;31.01.2024 08:00;1;5;1,10"),
        (3, "dock1.csv", "3;2024-01-31 08:00:00;1;6;1.10"),
        (4, "dock1.csv", "7;2024-01-31 08:00:00;1;6;"),
        (5, "dock1.csv", "4;2024-02-30 08:00:00;1;6;1.10"),
    ],
}
