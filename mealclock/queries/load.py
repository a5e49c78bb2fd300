"""Queries for courier supply and order demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealclock.functions.orders import calendar_columns
from mealclock.functions.supply import (
    RELATIVE_LOAD_COLUMNS,
    SUPPLY_COLUMNS,
    supply_columns,
)
from mealclock.operators import load
from mealclock.operators.lookup import Lookup
from mealclock.sources.tables import read_deliveries


def supply_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-order differences and ratios of on-shift and busy couriers and open orders."""
    orders = read_deliveries(spark, data_dir)
    enriched = orders.withColumns(supply_columns(load.ratio_fill(orders)))
    return enriched.select("order_id", *SUPPLY_COLUMNS)


def hourly_load_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean load by hour of day, per market and overall."""
    return load.hourly_load(read_deliveries(spark, data_dir))


def weekday_load_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean load by weekday, per market and across all markets."""
    return load.weekday_load(read_deliveries(spark, data_dir))


def relative_abundances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's load relative to the hourly mean, in its market and overall."""
    orders = read_deliveries(spark, data_dir)
    enriched = load.with_relative_load(
        orders, Lookup(load.hourly_load(orders), load.HOURLY_KEYS)
    )
    return enriched.select("order_id", *load.HOURLY_MEANS, *RELATIVE_LOAD_COLUMNS)


def attach_weekday_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the mean load for its weekday, in its market and across all markets."""
    orders = read_deliveries(spark, data_dir)
    weekday_lookup = Lookup(load.weekday_load(orders), load.WEEKDAY_KEYS)
    enriched = weekday_lookup.attach(orders.withColumns(calendar_columns()))
    return enriched.select("order_id", *load.WEEKDAY_KEYS, *load.WEEKDAY_MEANS)
