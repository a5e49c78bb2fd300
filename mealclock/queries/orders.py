"""Queries for inspecting, cleaning and splitting the order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealclock.functions.orders import (
    calendar_columns,
    duration,
    estimated_non_prep_seconds,
    prep_seconds_per_item,
)
from mealclock.functions.splits import fold, holdout_split
from mealclock.operators import cleaning, inspection, stores
from mealclock.plans import top_stores
from mealclock.runtime import collect_records, scratch_folder
from mealclock.schema import CATEGORY, CLEAN_CATEGORY, HOUR, LABEL, NON_PREP, WEEKDAY
from mealclock.sources.tables import read_deliveries
from mealclock.sources.versions import write_report

# Spot checks that analysts run on every new order history: check name -> column values to match.
SPOT_CHECKS = {
    "store": {"store_id": 5477},
    "market_subtotal": {"market_id": 1, "subtotal": 3441},
}


def preview_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five orders with the lowest IDs."""
    return inspection.preview(read_deliveries(spark, data_dir))


def profile_order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type, null count and distinct count; write a preview to the report."""
    orders = read_deliveries(spark, data_dir)
    preview = collect_records(inspection.preview(orders))
    write_report(spark, scratch_folder(spark, "column-profile"), preview=preview)
    return inspection.column_profile(orders)


def lookup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders matching each spot check, with the check name in ``lookup``."""
    matches = inspection.find_rows(read_deliveries(spark, data_dir), SPOT_CHECKS)
    return matches.select(
        "lookup",
        "order_id",
        "market_id",
        "store_id",
        CATEGORY,
        "created_at",
        "subtotal",
    )


def store_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders per store."""
    return stores.order_counts(read_deliveries(spark, data_dir))


def store_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's order count, distinct categories and most frequent category."""
    return stores.category_sets(read_deliveries(spark, data_dir))


def impute_store_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's original category and its store's most frequent category."""
    imputed = stores.with_clean_category(read_deliveries(spark, data_dir))
    return imputed.select("order_id", "store_id", CATEGORY, CLEAN_CATEGORY)


def top_store_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders of the ten busiest stores, with the store's rank and order count."""
    orders = stores.orders_of_busiest_stores(read_deliveries(spark, data_dir))
    return orders.select(
        "order_id",
        "store_id",
        "store_rank",
        "store_orders",
        duration().alias("duration"),
    )


def approx_top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stores by approximate order count, estimated with a sketch."""
    busiest_stores = stores.approximate_busiest_stores(read_deliveries(spark, data_dir))
    return busiest_stores.selectExpr(
        "store_rank", "store_id", "store_orders AS approx_orders"
    )


def approx_distinct_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of distinct stores, per market and overall."""
    return stores.approximate_store_counts(read_deliveries(spark, data_dir))


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep orders that took longer than the estimated placing and driving time but under a day."""
    return cleaning.filter_plausible_orders(read_deliveries(spark, data_dir)).select(
        "order_id",
        "store_id",
        duration().alias("duration"),
        estimated_non_prep_seconds().alias(NON_PREP),
    )


def complete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep orders that took under a day and have no null fields after category imputation."""
    orders = read_deliveries(spark, data_dir)
    return cleaning.filter_complete_orders(orders, stores.fit_categories(orders))


def order_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's duration, non-prep time, prep time per item, hour and weekday."""
    orders = read_deliveries(spark, data_dir).withColumns(calendar_columns())
    return orders.select(
        "order_id",
        duration().alias(LABEL),
        estimated_non_prep_seconds().alias(NON_PREP),
        prep_seconds_per_item().alias("est_time_prep_per_item"),
        HOUR,
        WEEKDAY,
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order to train or test for both the default 20% holdout and a 30% holdout."""
    return read_deliveries(spark, data_dir).select(
        "order_id",
        holdout_split().alias("split"),
        holdout_split(top_stores.TEST_SHARE).alias("split_30"),
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training order to one of five folds and add the fold size."""
    train = read_deliveries(spark, data_dir).where(holdout_split() == "train")
    folds = train.select("order_id", fold().alias("fold"))
    # One row per fold, so small enough to broadcast.
    sizes = folds.groupBy("fold").agg(F.count("*").alias("fold_size"))
    return folds.join(F.broadcast(sizes), "fold", "left").select(
        "order_id", "fold", "fold_size"
    )
