"""Queries that run the streaming jobs over stored tables until all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealclock import schema
from mealclock.plans.ensemble import OrderBooster
from mealclock.runtime import scratch_folder
from mealclock.sources.stored_table import read_published_table
from mealclock.sources.streams import replay_table
from mealclock.sources.tables import read_deliveries, table_path
from mealclock.streaming import changes, export, new_orders


def stream_ingest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export as a stream and return the audit of skipped, rejected and loaded lines."""
    output_dir = scratch_folder(spark, "stream")
    lines = replay_table(
        spark, table_path(data_dir, "export_lines"), schema.EXPORT_LINES
    )
    export.ingest_lines(lines, output_dir).awaitTermination()
    return read_published_table(spark, f"{output_dir}/audit")


def stream_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest state and duration, maintained from the change stream."""
    output_dir = scratch_folder(spark, "stream")
    changes.track_latest_orders(
        _replay_order_feed(spark, data_dir), output_dir
    ).awaitTermination()
    return read_published_table(spark, f"{output_dir}/orders")


def stream_store_prep_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's prep time mean and stddev, retracting superseded order versions."""
    output_dir = scratch_folder(spark, "stream")
    changes.track_prep_moments(
        _replay_order_feed(spark, data_dir), output_dir
    ).awaitTermination()
    return changes.read_prep_moments(spark, output_dir)


def stream_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store baseline errors by market and day, joining orders to their later deliveries."""
    output_dir = scratch_folder(spark, "stream")
    orders = _replay_new_orders(spark, data_dir)
    feed = _replay_order_feed(spark, data_dir)
    history = read_deliveries(spark, data_dir)
    changes.track_baseline_errors(orders, feed, history, output_dir).awaitTermination()
    return changes.read_baseline_errors(spark, output_dir)


def stream_hourly_load_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean load by market and hour of day, updated incrementally from new orders."""
    output_dir = scratch_folder(spark, "stream")
    new_orders.track_hourly_load(
        _replay_new_orders(spark, data_dir), output_dir
    ).awaitTermination()
    return read_published_table(spark, f"{output_dir}/hourly_load")


def stream_relative_abundances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming order's market load relative to the historical load for that hour."""
    output_dir = scratch_folder(spark, "stream")
    orders = _replay_new_orders(spark, data_dir)
    history = read_deliveries(spark, data_dir)
    new_orders.track_relative_load(orders, history, output_dir).awaitTermination()
    return read_published_table(spark, f"{output_dir}/abundances")


def stream_score_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the boosted model, then score each incoming order with the saved model."""
    output_dir = scratch_folder(spark, "stream")
    OrderBooster.fit(read_deliveries(spark, data_dir)).save(
        spark, f"{output_dir}/model"
    )
    orders = _replay_new_orders(spark, data_dir)
    new_orders.score_new_orders(
        orders, f"{output_dir}/model", output_dir
    ).awaitTermination()
    return read_published_table(spark, f"{output_dir}/estimates")


def _replay_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, table_path(data_dir, "new_orders"), schema.NEW_ORDERS)


def _replay_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, table_path(data_dir, "order_feed"), schema.ORDER_FEED)
