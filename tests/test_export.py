"""Tests for reading the raw CSV export. All malformed lines here are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from mealclock.plans.ingest import ingest_export
from mealclock.runtime import create_small_dataframe
from mealclock.schema import EXPORT_LINES, ORDER_FIELDS
from mealclock.sources.export import get_accepted_orders, parse_lines, read_export_files
from tests.made_up import csv_line, order

HEADER = ",".join(ORDER_FIELDS.names)
GOOD = csv_line(order(0))


def make_csv_line(**overrides):
    """Build a CSV line from a valid one, replacing the given fields with raw text."""
    return ",".join(
        (
            dict(zip(ORDER_FIELDS.names, GOOD.split(","), strict=True)) | overrides
        ).values()
    )


def make_lines_df(session, lines):
    return create_small_dataframe(
        session,
        ((line_id, "a.csv", text) for line_id, text in enumerate(lines)),
        EXPORT_LINES,
    )


def collect_parse_results(session, lines):
    parsed_df = parse_lines(make_lines_df(session, lines)).orderBy("line_id")
    return parsed_df.select("status", "reason", "bad_column").collect()


def test_null_empty_and_header_lines_are_skipped(spark):
    lines = [None, "", HEADER, "market_id", '"market_id",x']
    assert [result.status for result in collect_parse_results(spark, lines)] == [
        "skipped"
    ] * len(lines)


def test_malformed_records_are_rejected(spark):
    categories = ['"open', 'in"side', '"closed"late', ' "padded"', '"a""']
    lines = [
        " ",
        GOOD + ",",
        GOOD.rpartition(",")[0],
        HEADER.replace(",", ";"),
        GOOD + ',"a ""b"""' * 50_000,
        *(make_csv_line(store_primary_category=text) for text in categories),
    ]
    assert collect_parse_results(spark, lines) == [
        ("rejected", "field_count", None)
    ] * len(lines)


def test_first_invalid_column_is_reported(spark):
    invalid_values = {
        "subtotal": [
            "3.5",
            "1e3",
            "+3",
            " 3",
            "3.",
            "\u0663",
            "9223372036854775808",
            '"1,250"',
        ],
        "total_busy_dashers": [
            "inf",
            "Infinity",
            "1e3",
            "1.5d",
            ".5",
            "-",
            "NAN",
            "1.0\n",
        ],
        "created_at": [
            "2024-02-30 10:00:00",
            "2023-02-29 10:00:00",
            "2024-03-01 24:00:00",
            "2024-03-01 10:00:60",
            "2024-03-01T10:00:00",
            "2024-3-1 10:00:00",
            "2024-03-01",
            "0000-01-01 00:00:00",
        ],
    }
    cases = [
        (column, text) for column, values in invalid_values.items() for text in values
    ]
    lines = [
        make_csv_line(estimated_order_place_duration="x", **{column: text})
        for column, text in cases
    ]
    assert collect_parse_results(spark, lines) == [
        ("rejected", "bad_time" if column == "created_at" else "bad_number", column)
        for column, _ in cases
    ]


def test_accepted_values_are_cast_and_strings_are_preserved(cramped):
    cases = [
        ("subtotal", "3.0", 3),
        ("subtotal", '"007"', 7),
        ("subtotal", "-9223372036854775808.00", -(2**63)),
        ("subtotal", "9007199254740993", 2**53 + 1),
        ("total_busy_dashers", "-1.25", -1.25),
        ("created_at", "2024-03-10 02:30:00", datetime(2024, 3, 10, 2, 30)),
        ("store_primary_category", '"a, ""b"" "', 'a, "b" '),
        ("store_primary_category", " NA\\", " NA\\"),
        ("store_primary_category", '""', None),
        *(
            ("store_id", marker, None)
            for marker in ("", "NA", "N/A", "NaN", "nan", "null", "NULL")
        ),
    ]
    lines_df = make_lines_df(
        cramped, [make_csv_line(**{column: text}) for column, text, _ in cases]
    )
    orders = get_accepted_orders(parse_lines(lines_df)).orderBy("order_id").collect()
    for row, (column, _, expected) in zip(orders, cases, strict=True):
        assert row[column] == expected


def test_line_ids_are_sequential_across_files_and_partitions(spark, tmp_path):
    files = {
        name: [HEADER, *(f"{name} {n}" for n in range(400)), ""] for name in ("a", "b")
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes(("\r\n".join(lines) + "\r\n").encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    expected_lines = [
        (name, text, n) for name in files for n, text in enumerate(files[name], start=1)
    ]
    assert sorted(read_export_files(session, str(tmp_path)).collect()) == [
        (line_id, *line) for line_id, line in enumerate(expected_lines, start=1)
    ]


@pytest.mark.parametrize("n_runs", [1, 2])
def test_ingest_is_idempotent_and_quarantines_rejected_lines(spark, tmp_path, n_runs):
    for _ in range(n_runs):
        tables = ingest_export(
            make_lines_df(spark, [HEADER, GOOD, "cut", GOOD]), str(tmp_path)
        )
    assert sorted(tables.orders.read().select("order_id").collect()) == [(1,), (3,)]
    assert tables.quarantine.read().collect() == [
        (2, "a.csv", "field_count", None, "cut")
    ]
