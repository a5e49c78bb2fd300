"""Queries for per-item preparation time statistics by store and food category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealclock.functions.orders import calendar_columns
from mealclock.operators import profiles
from mealclock.operators.group_stats import with_z_scores
from mealclock.operators.lookup import Lookup
from mealclock.schema import CLEAN_CATEGORY
from mealclock.sources.tables import read_deliveries


def store_prep_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute within-store z-scores of per-item prep time; ``kept`` is false for outliers."""
    prep_times = profiles.prep_times(read_deliveries(spark, data_dir))
    z_scores = with_z_scores(prep_times, profiles.STORE_KEYS, "prep")
    return z_scores.selectExpr(
        "order_id",
        "store_id",
        "prep",
        "group_mean AS store_mean",
        "group_std AS store_std",
        "z_score",
        "kept",
    )


def store_prep_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-item prep time statistics by store, excluding outliers."""
    return profiles.store_profiles(read_deliveries(spark, data_dir))


def store_weekday_prep_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-item prep time statistics by store and weekday, including outliers."""
    return profiles.store_weekday_profiles(read_deliveries(spark, data_dir))


def category_prep_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-item prep time statistics by imputed food category, excluding outliers."""
    return profiles.category_profiles(read_deliveries(spark, data_dir))


def approx_category_prep_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category profiles with exact moments and an approximate median."""
    return profiles.approximate_category_profiles(read_deliveries(spark, data_dir))


def approx_store_prep_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median prep time by store and weekday."""
    return profiles.approximate_weekday_medians(read_deliveries(spark, data_dir))


def attach_store_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to their store's overall and weekday profiles, dropping those missing either."""
    return _with_store_profiles(read_deliveries(spark, data_dir)).select(
        "order_id",
        *profiles.STORE_WEEKDAY_KEYS,
        *profiles.STORE_PROFILE,
        *profiles.WEEKDAY_PROFILE,
    )


def total_prep_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each order's total prep time from its store's overall and weekday profiles."""
    enriched = _with_store_profiles(read_deliveries(spark, data_dir))
    return enriched.withColumns(profiles.total_prep_columns()).select(
        "order_id", "store_id", "total_items", *profiles.TOTAL_PREP_ESTIMATES
    )


def attach_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the prep time profile of its store's category."""
    orders = read_deliveries(spark, data_dir)
    lookup = Lookup(profiles.category_profiles_by_store(orders), profiles.STORE_KEYS)
    return lookup.attach(orders).select(
        "order_id", CLEAN_CATEGORY, *profiles.CATEGORY_PROFILE
    )


def _with_store_profiles(orders: DataFrame) -> DataFrame:
    lookup = Lookup(profiles.combined_profiles(orders), profiles.STORE_WEEKDAY_KEYS)
    return lookup.attach(orders.withColumns(calendar_columns()))
