"""Streaming jobs on the order change feed, where updates can arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mealclock.functions.numbers import all_not_null
from mealclock.functions.orders import duration, prep_seconds_per_item
from mealclock.operators.baseline import fit_baseline, store_durations
from mealclock.operators.feed import VERSION_COLUMNS, latest, latest_messages
from mealclock.schema import ORDER_FIELDS
from mealclock.sources.stored_table import StoredTable, read_published_table
from mealclock.streaming import moments
from mealclock.streaming.sinks import upsert_batch, start_stream

_ORDER_VERSION_SCHEMA = "order_id long, message_id long, updated_at timestamp_ntz"


def track_latest_orders(
    feed: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each order's latest message and duration into ``<output_dir>/orders``."""
    schema = f"{_ORDER_VERSION_SCHEMA}, {ORDER_FIELDS.toDDL()}, duration double"
    table = StoredTable(feed.sparkSession, f"{output_dir}/orders", schema)

    def get_latest_orders(messages: DataFrame) -> DataFrame:
        return latest_messages(messages).withColumn("duration", duration())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(table, batch, ["order_id"], get_latest_orders, batch_id)

    return start_stream(feed, output_dir, write_batch, trigger_interval)


def track_prep_moments(
    feed: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each store's prep time mean and standard deviation; see :func:`read_prep_moments`.

    A correction retracts the order's previous contribution, even if its store has changed.
    """
    spark = feed.sparkSession
    tracker = moments.IncrementalMoments(
        orders=StoredTable(
            spark,
            f"{output_dir}/orders",
            f"{_ORDER_VERSION_SCHEMA}, store_id long, prep double",
        ),
        totals=StoredTable(
            spark,
            f"{output_dir}/prep_moments",
            f"store_id long, prep_mean double, prep_std double, {moments.SUMS_SCHEMA}",
        ),
        keys=("store_id",),
        settle=partial(latest_messages, columns=["store_id", "prep"]),
        measure=_select_valid_prep_times,
        figures={
            "prep_mean": moments.running_mean(),
            "prep_std": moments.running_stddev(),
        },
    )
    messages = feed.select(
        "order_id", *VERSION_COLUMNS, "store_id", prep_seconds_per_item().alias("prep")
    )
    return start_stream(messages, output_dir, tracker.apply, trigger_interval)


def read_prep_moments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest statistics from :func:`track_prep_moments` for stores that have orders."""
    totals = read_published_table(spark, f"{output_dir}/prep_moments")
    return totals.where("n_orders > 0").select(
        "store_id", "n_orders", "prep_mean", "prep_std"
    )


def track_baseline_errors(
    orders: DataFrame,
    feed: DataFrame,
    history: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the store baseline's errors by market and day; see :func:`read_baseline_errors`.

    Placement and delivery events can arrive in either order with unbounded delay, and deliveries
    can be corrected. A stream-stream join supports neither, so both streams are upserted into one
    row per order, each populating its own columns.
    """
    spark = feed.sparkSession
    baseline = fit_baseline(store_durations(history))
    tracker = moments.IncrementalMoments(
        orders=StoredTable(
            spark,
            f"{output_dir}/orders",
            f"{_ORDER_VERSION_SCHEMA}, actual_delivery_time timestamp_ntz, "
            "market_id long, created_at timestamp_ntz, baseline double",
        ),
        totals=StoredTable(
            spark,
            f"{output_dir}/baseline_errors",
            f"created_date date, market_id long, mae double, rmse double, {moments.SUMS_SCHEMA}",
        ),
        keys=("created_date", "market_id"),
        settle=_merge_placements_and_deliveries,
        measure=_compute_absolute_errors,
        figures={
            "mae": moments.running_mean(),
            "rmse": moments.running_root_mean_square(),
        },
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = baseline.attach(_merge_placements_and_deliveries(batch), "left")
        tracker.apply(scored.drop("store_id"), batch_id)

    placements = orders.select("order_id", "market_id", "created_at", "store_id")
    deliveries = feed.select("order_id", *VERSION_COLUMNS, "actual_delivery_time")
    events = placements.unionByName(deliveries, allowMissingColumns=True)
    return start_stream(events, output_dir, write_batch, trigger_interval)


def read_baseline_errors(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest error metrics from :func:`track_baseline_errors`."""
    return read_published_table(spark, f"{output_dir}/baseline_errors").selectExpr(
        "market_id", "created_date", "n_orders", "n_values AS n_scored", "mae", "rmse"
    )


def _select_valid_prep_times(orders: DataFrame) -> DataFrame:
    return orders.where("store_id IS NOT NULL AND prep > 0").selectExpr(
        "store_id", "prep AS value"
    )


def _merge_placements_and_deliveries(halves: DataFrame) -> DataFrame:
    """Return one row per order with its latest delivery time and any known placement fields."""
    delivery_cols = {"order_id", *VERSION_COLUMNS, "actual_delivery_time"}
    placement_cols = [name for name in halves.columns if name not in delivery_cols]
    return (
        halves.groupBy("order_id")
        .agg(
            latest(["actual_delivery_time"]),
            *(F.max(c).alias(c) for c in placement_cols),
        )
        .select("order_id", "latest.*", *placement_cols)
    )


def _compute_absolute_errors(orders: DataFrame) -> DataFrame:
    return orders.where(all_not_null(["market_id", "created_at"])).select(
        "market_id",
        F.col("created_at").cast("date").alias("created_date"),
        F.abs(duration() - F.col("baseline")).alias("value"),
    )
