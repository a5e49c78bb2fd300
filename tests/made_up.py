"""Small synthetic test tables: orders with a learnable signal and many edge cases."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mealclock import schema
from mealclock.models.matrix import FeatureMatrix
from mealclock.runtime import create_small_dataframe
from mealclock.sources.tables import conform_to_schema

Record = dict[str, Any]

MONDAY = datetime(2024, 3, 4, 12)
CHAIN_STORE_ID = 1

# Edge-case strings that can break naive comparisons, column names or CSV headers.
CATEGORIES = (
    "noodle-bar",
    "Noodle-Bar",
    "noodle-bar ",
    'soup, "bread" & more',
    "no.9 `diner` 100%41 o'clock\\",
    "cr\u00eape",
    "cre\u0302pe",
    "\U0001f95f__bar",
    "\uff50\uff49\uff45",
    "",
)


def order(order_id: int, seconds: float | None = 1800, **overrides: Any) -> Record:
    """Build a default order with a delivery duration of ``seconds`` and apply the overrides."""
    created_at = overrides.get("created_at", MONDAY)
    delivered_at = (
        None
        if None in (created_at, seconds)
        else created_at + timedelta(seconds=seconds)
    )
    defaults = {
        "order_id": order_id,
        "market_id": 1,
        "created_at": created_at,
        "actual_delivery_time": delivered_at,
        "store_id": CHAIN_STORE_ID,
        "store_primary_category": "noodle-bar",
        "order_protocol": 1,
        "total_items": 1,
        "subtotal": 1000,
        "num_distinct_items": 1,
        "min_item_price": 500,
        "max_item_price": 900,
        "total_onshift_dashers": 10.0,
        "total_busy_dashers": 4.0,
        "total_outstanding_orders": 5.0,
        "estimated_order_place_duration": 200.0,
        "estimated_store_to_consumer_driving_duration": 400.0,
    }
    return defaults | overrides


def make_message(message_id: int, offset_minutes: int, record: Record) -> Record:
    """Build a feed message for the order, timestamped ``offset_minutes`` after ``MONDAY``."""
    timestamp = MONDAY + timedelta(minutes=offset_minutes)
    return record | {
        "message_id": message_id,
        "updated_at": timestamp,
        "received_at": timestamp,
    }


def csv_line(record: Record) -> str:
    """Serialise an order as a line of the CSV export."""

    def format_field(value: Any) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if {",", '"'} & set(text) else text

    return ",".join(format_field(record[name]) for name in schema.ORDER_FIELDS.names)


def make_arrow_table(records: Iterable[Record], table_schema: StructType) -> pa.Table:
    """Build an Arrow table from the records using the given Spark schema."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(table_schema))


def make_df(
    spark: SparkSession,
    records: Iterable[Record],
    table_schema: StructType = schema.ORDERS,
) -> DataFrame:
    """Build a DataFrame and conform it to the schema, as the library's readers do."""
    return conform_to_schema(
        spark.createDataFrame(make_arrow_table(records, table_schema), table_schema),
        table_schema,
    )


def make_matrix(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> FeatureMatrix:
    """Build a matrix with features ``x0``, ``x1``, etc., using row indices as order IDs."""
    rows = zip(range(len(labels)), labels.tolist(), features.tolist(), strict=True)
    df = create_small_dataframe(
        spark, rows, "order_id long, label double, values array<double>"
    )
    feature_names = (f"x{index}" for index in range(features.shape[1]))
    return FeatureMatrix.of(df, "label", df["values"], feature_names)


def make_typical_orders(order_ids: Iterable[int], seed: int) -> list[Record]:
    """Generate orders whose duration depends on item count, store, load and driving time.

    The data is skewed: about a third of the orders belong to the chain store.
    """
    rng = random.Random(seed)
    orders = []
    for order_id in order_ids:
        store_id = CHAIN_STORE_ID if rng.random() < 1 / 3 else rng.randint(2, 14)
        n_items = rng.choice((1, 1, 2, 2, 3, 6))
        n_onshift = rng.randint(0, 40)
        n_outstanding = max(0, n_onshift + rng.randint(-5, 9))
        driving_seconds = rng.randint(200, 900)
        price = 300 + 40 * store_id + rng.randint(0, 60)
        expected_seconds = (
            600 + driving_seconds + n_items * (150 + 20 * store_id) + 30 * n_outstanding
        )
        orders.append(
            order(
                order_id,
                round(expected_seconds * rng.gammavariate(60, 1 / 60)),
                market_id=1 + store_id % 3,
                created_at=MONDAY
                + timedelta(days=rng.randrange(14), minutes=rng.randrange(180)),
                store_id=store_id,
                store_primary_category=CATEGORIES[store_id % len(CATEGORIES)],
                order_protocol=(1, 2, 10)[store_id % 4 % 3],
                total_items=n_items,
                subtotal=n_items * price,
                num_distinct_items=max(1, n_items - 1),
                min_item_price=price - 50,
                max_item_price=price + rng.randint(0, 90),
                total_onshift_dashers=float(n_onshift),
                total_busy_dashers=float(max(0, n_onshift - rng.randint(-2, 6))),
                total_outstanding_orders=float(n_outstanding),
                estimated_order_place_duration=(180.0, 420.0)[store_id % 2],
                estimated_store_to_consumer_driving_duration=float(driving_seconds),
            )
        )
    return orders


def inject_invalid_values(orders: Sequence[Record], seed: int) -> list[Record]:
    """Copy the orders, giving every eighth one a null, non-finite or otherwise incorrect field."""
    rng = random.Random(seed)
    corrupted_orders = [dict(record) for record in orders]
    for record in corrupted_orders[3::8]:
        column = rng.choice(schema.ORDER_FIELDS.names)
        if isinstance(record[column], float):
            record[column] = rng.choice(
                (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -2.0)
            )
        elif column == schema.CATEGORY:
            record[column] = rng.choice((None, *CATEGORIES))
        else:
            record[column] = rng.choice((None, 0)) if column == "total_items" else None
    return corrupted_orders


def history() -> list[Record]:
    """Generate about 2,600 historical orders covering every edge case the jobs handle."""
    edge_cases = [
        *(order(0, seconds) for seconds in (-50, 0, 600, 601, 86400, 200_000)),
        *(order(0, 2500, store_id=20, total_items=3) for _ in range(7)),
        *(order(0, 2100) for _ in range(150)),
        order(0, store_id=21),
        order(0, None, store_id=22),
        *(
            order(0, 2000 + n, store_id=23, store_primary_category=None)
            for n in range(4)
        ),
        *(
            order(
                0, 2000 + n, store_id=24, store_primary_category=CATEGORIES[7 + n % 2]
            )
            for n in range(4)
        ),
        *(order(0, 2000 + n, store_id=25) for n in (-300, 300, *[0] * 17)),
        order(0, None, store_id=25, created_at=MONDAY + timedelta(days=1)),
        order(0, store_id=5477, subtotal=3441),
        order(0, 2400, created_at=datetime(2024, 3, 10, 1, 50)),
        order(0, 2400, created_at=datetime(2024, 3, 10, 2, 30)),
        *(
            order(0, market_id=9, **dict.fromkeys(schema.LOAD_COLUMNS, 0.0))
            for _ in range(2)
        ),
    ]
    renumbered = [
        record | {"order_id": 5000 + 3 * index}
        for index, record in enumerate(edge_cases)
    ]
    return renumbered + inject_invalid_values(
        make_typical_orders(range(2400), seed=1), seed=2
    )


def make_future_orders() -> list[Record]:
    """Generate new orders in their final state, some with values not seen in the history."""
    unseen_value_orders = [
        order(9000, store_id=999),
        order(9001, market_id=77),
        order(9002, order_protocol=77),
    ]
    return (
        inject_invalid_values(make_typical_orders(range(8000, 8300), seed=3), seed=4)
        + unseen_value_orders
    )


def feed() -> list[Record]:
    """Generate shuffled placements, deliveries and corrections, with duplicates and tied times."""
    versions = [
        (0, record | {"actual_delivery_time": None}) for record in make_future_orders()
    ]
    versions += [(5, record | {"store_id": 3}) for record in make_future_orders()[::7]]
    versions += [(5, record) for record in make_future_orders()[10:]]
    versions += [
        (9, record | {"actual_delivery_time": None})
        for record in make_future_orders()[::23]
    ]
    versions += [
        (9, record | {"store_id": 4})
        for record in history()
        if record["store_id"] == 23
    ]
    messages = [
        make_message(message_id, *version)
        for message_id, version in enumerate(versions)
    ]
    messages += messages[::11]
    random.Random(5).shuffle(messages)
    return messages


def export_lines() -> list[Record]:
    """Generate the lines of a two-file CSV export, including synthetic malformed lines."""
    header = ",".join(schema.ORDER_FIELDS.names)
    valid_line = csv_line(order(0))
    lines = [
        header,
        *map(
            csv_line,
            inject_invalid_values(make_typical_orders(range(700), seed=6), seed=7),
        ),
    ]
    lines[300:300] = [
        header,
        None,
        "",
        valid_line,
        valid_line,
        valid_line[:40],
        valid_line + ",resent" * 2000,
        valid_line.replace(",", ";"),
        valid_line.replace("noodle-bar", '"open'),
        csv_line(order(0, subtotal="1,250")),
        csv_line(order(0) | {"created_at": "2024-02-30 10:00:00", "total_items": 2.5}),
    ]
    return [
        {
            "line_id": line_id,
            "file_name": "Ab"[line_id > 300] + ".csv",
            "line_text": text,
        }
        for line_id, text in enumerate(lines, start=1)
    ]


def prediction_log() -> list[Record]:
    """Generate predictions for several models, with ties, nulls, duplicates and constant labels."""
    rng = random.Random(8)
    entries = []
    for prediction_id in range(1500):
        actual_seconds = rng.gauss(3000, 700)
        predicted_seconds = actual_seconds + rng.gauss(0, 500)
        late_probability = 1 / (1 + math.exp((3600 - predicted_seconds) / 400))
        model_name, outputs = rng.choice(
            (
                ("wide", {"predicted_seconds": predicted_seconds}),
                (
                    "Wide",
                    {
                        "predicted_seconds": predicted_seconds + 900,
                        "late_probability": late_probability,
                    },
                ),
                ("scaled", {"predicted_scaled": (predicted_seconds - 3000) / 700}),
                ("stump", {"late_probability": round(late_probability, 1)}),
                ("narrow", {"late_probability": 0.25 + late_probability * 1e-6}),
            )
        )
        split = rng.choice(("train", "test", "cv"))
        entry = outputs | {
            "prediction_id": prediction_id,
            "model_name": model_name,
            "data_split": split,
            "cv_fold": rng.randrange(5) if split == "cv" else None,
            "store_id": rng.choice((CHAIN_STORE_ID, CHAIN_STORE_ID, 2, 3, 20, 999)),
            "market_id": rng.randint(1, 3),
            "actual_seconds": actual_seconds,
        }
        if prediction_id % 9 == 0:
            column = rng.choice(
                ("cv_fold", "store_id", "market_id", "actual_seconds", *outputs)
            )
            entry[column] = (
                math.nan
                if isinstance(entry[column], float) and prediction_id % 2
                else None
            )
        entries.append(entry)
    constant_entry = {
        "model_name": "stopped",
        "data_split": "train",
        "actual_seconds": 3600.0,
    }
    constant_entry |= {
        "predicted_seconds": 10.0,
        "predicted_scaled": 2.0,
        "late_probability": 0.5,
    }
    entries += [
        constant_entry | {"prediction_id": 2000 + offset} for offset in range(3)
    ]
    return entries + entries[::13]


def write_tables(output_dir: Path) -> None:
    """Write all five tables to ``output_dir`` as Parquet files."""
    tables = {
        "deliveries": (history(), schema.ORDERS),
        "new_orders": (
            make_future_orders() + make_future_orders()[::9],
            schema.NEW_ORDERS,
        ),
        "order_feed": (feed(), schema.ORDER_FEED),
        "export_lines": (export_lines(), schema.EXPORT_LINES),
        "prediction_log": (prediction_log(), schema.PREDICTION_LOG),
    }
    for name, (records, table_schema) in tables.items():
        pq.write_table(
            make_arrow_table(records, table_schema), output_dir / f"{name}.parquet"
        )
