"""Input table schemas and column names shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Order fields from the source system, in export column order. A dasher is a courier.
ORDER_FIELDS = StructType(
    [
        StructField("market_id", LongType()),
        StructField("created_at", TimestampNTZType()),
        StructField("actual_delivery_time", TimestampNTZType()),
        StructField("store_id", LongType()),
        StructField("store_primary_category", StringType()),
        StructField("order_protocol", LongType()),
        StructField("total_items", LongType()),
        StructField("subtotal", LongType()),
        StructField("num_distinct_items", LongType()),
        StructField("min_item_price", LongType()),
        StructField("max_item_price", LongType()),
        StructField("total_onshift_dashers", DoubleType()),
        StructField("total_busy_dashers", DoubleType()),
        StructField("total_outstanding_orders", DoubleType()),
        StructField("estimated_order_place_duration", DoubleType()),
        StructField("estimated_store_to_consumer_driving_duration", DoubleType()),
    ]
)

ORDERS = StructType([StructField("order_id", LongType()), *ORDER_FIELDS])

NEW_ORDERS = StructType(
    [field for field in ORDERS if field.name != "actual_delivery_time"]
)

ORDER_FEED = StructType(
    [
        StructField("message_id", LongType()),
        StructField("updated_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *ORDERS,
    ]
)

EXPORT_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_text", StringType()),
    ]
)

PREDICTION_LOG = StructType(
    [
        StructField("prediction_id", LongType()),
        StructField("model_name", StringType()),
        StructField("data_split", StringType()),
        StructField("cv_fold", IntegerType()),
        StructField("store_id", LongType()),
        StructField("market_id", LongType()),
        StructField("actual_seconds", DoubleType()),
        StructField("predicted_seconds", DoubleType()),
        StructField("predicted_scaled", DoubleType()),
        StructField("late_probability", DoubleType()),
    ]
)

# Numeric measures: the order fields other than keys, codes and timestamps.
NUMERICS = tuple(ORDER_FIELDS.names[ORDER_FIELDS.names.index("total_items") :])

# Load columns: demand and courier supply near the store when the order was placed.
OUTSTANDING = "total_outstanding_orders"
ONSHIFT = "total_onshift_dashers"
BUSY = "total_busy_dashers"
LOAD_COLUMNS = (OUTSTANDING, ONSHIFT, BUSY)

# Derived columns.
LABEL = "actual_total_delivery_duration"
NON_PREP = "est_time_non_prep"
HOUR = "created_hour_of_day"
WEEKDAY = "created_day_of_week"
CATEGORY = "store_primary_category"
CLEAN_CATEGORY = "clean_store_primary_category"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Fail fast if ``df`` is missing required columns, listing all of them in the error."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks required columns: {', '.join(missing)}"
        )
