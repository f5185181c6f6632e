"""Edge cases for delivery line parsing. All lines are synthetic, many deliberately malformed."""

from decimal import Decimal

from stockflow.plans.stock.deliveries import FIELDS, load_deliveries, parse_lines
from tests.support.tables import parse_ts, collect_sorted

VALID_RECORD = dict(zip(FIELDS, ["1", "2024-02-29 23:59:59", "2", "3", "4.50"]))

ACCEPTED_VALUES = [
    ("receipt_id", "-007", -7),
    ("qty", "9" * 18, 10**18 - 1),
    ("goods_id", "  5 ", 5),
    ("ts", "31.03.2024 02:30", parse_ts("03-31 02:30")),
    ("ts", "1582-10-10 00:00:00", parse_ts("1582-10-10")),
    ("unit_cost", "0,07", Decimal("0.07")),
    ("unit_cost", "9" * 16 + ".99", Decimal("9" * 16 + ".99")),
    ("unit_cost", " ", None),
]
MALFORMED_VALUES = {
    "receipt_id": ["", "+1", "1.0", "1" * 19, "\t1", "١", "Receipt_id"],
    "qty": ["3 pcs", "1e3", "-", "3\n", "3 "],
    "ts": [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-1-01 10:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00",
        "2024-01-01",
        "0000-01-01 10:00:00",
        "01.01.2024 10:00:00",
        "01.13.2024 10:00",
    ],
    "unit_cost": [
        "4",
        "4.5",
        ".50",
        "-4.50",
        "4.500",
        "1" * 17 + ".00",
        "4.50;",
        "4.50\n",
    ],
}


def build_line_with_field(field, text):
    return ";".join((VALID_RECORD | {field: text}).values())


def parse_raw_lines(spark, lines):
    parsed_df = parse_lines(
        spark.createDataFrame([(line,) for line in lines], "raw_line string")
    )
    return {row.raw_line: row for row in parsed_df.collect()}


def test_parses_accepted_formats(spark):
    rows = parse_raw_lines(
        spark,
        [build_line_with_field(field, text) for field, text, _ in ACCEPTED_VALUES],
    )
    for field, text, expected in ACCEPTED_VALUES:
        row = rows[build_line_with_field(field, text)]
        assert (row.status, row[field]) == (None, expected), row


def test_malformed_lines_have_all_fields_null(spark):
    lines = [
        build_line_with_field(field, text)
        for field, texts in MALFORMED_VALUES.items()
        for text in texts
    ]
    for row in parse_raw_lines(
        spark, [*lines, "1;2024-01-01 10:00:00;2;3", ";;;;", "\t"]
    ).values():
        assert (row.status, {row[field] for field in FIELDS}) == (
            "malformed",
            {None},
        ), row


def test_blank_lines_and_headers_are_skipped(spark):
    rows = parse_raw_lines(
        spark, [None, "", "   ", "receipt_id", " receipt_id ;anything"]
    )
    assert {row.status for row in rows.values()} == {"skipped"}


def test_max_quantity_does_not_fail_job(spark, warehouse):
    lines = [(1, "dock1.csv", build_line_with_field("qty", "9" * 18))]
    input_dir = warehouse(goods=[(2, "crate", None, 10**6, 1)], delivery_lines=lines)
    assert collect_sorted(load_deliveries(spark, input_dir), "status", "qty") == [
        ("loaded", 10**18 - 1)
    ]
