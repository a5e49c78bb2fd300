"""Data cleaning rules that select valid orders for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealclock.functions.numbers import all_not_null
from mealclock.functions.orders import ONE_DAY_SECONDS, duration, has_plausible_duration
from mealclock.operators.lookup import Lookup
from mealclock.schema import CATEGORY, CLEAN_CATEGORY, ORDER_FIELDS


def filter_plausible_orders(orders: DataFrame) -> DataFrame:
    """Keep orders that took longer than their placement and driving estimates, but under a day."""
    return orders.where(has_plausible_duration())


def repair_categories(orders: DataFrame, categories: Lookup) -> DataFrame:
    """Overwrite each order's category with its store's, or NULL if the store has none."""
    repaired = categories.attach(orders.drop(CATEGORY), "left")
    return repaired.withColumnRenamed(CLEAN_CATEGORY, CATEGORY).select(*orders.columns)


def filter_complete_orders(orders: DataFrame, categories: Lookup) -> DataFrame:
    """Add ``duration`` and keep orders under a day with no NULL fields after category repair."""
    filtered = orders.withColumn("duration", duration()).where(
        F.col("duration") < ONE_DAY_SECONDS
    )
    return repair_categories(filtered, categories).where(
        all_not_null(ORDER_FIELDS.names)
    )
