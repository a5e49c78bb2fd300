"""Preparation profiles: per-item preparation time statistics by store, weekday and category."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealclock.functions.aggregates import mean, sample_stddev
from mealclock.functions.orders import calendar_columns, prep_seconds_per_item
from mealclock.operators.group_stats import (
    STATISTICS,
    GroupedValues,
    approximate_median,
    trim_outliers,
)
from mealclock.operators.lookup import Lookup
from mealclock.operators.stores import store_categories_from_counts, fit_categories
from mealclock.runtime import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    rows_per_task,
)
from mealclock.schema import CATEGORY, CLEAN_CATEGORY, WEEKDAY

STORE_KEYS = ("store_id",)
STORE_WEEKDAY_KEYS = ("store_id", WEEKDAY)
CATEGORY_KEYS = (CLEAN_CATEGORY,)

# Order columns required to compute store profiles.
PREP_INPUTS = (
    "order_id",
    "store_id",
    "created_at",
    "actual_delivery_time",
    "total_items",
    "estimated_order_place_duration",
    "estimated_store_to_consumer_driving_duration",
)

STORE_PROFILE = tuple(f"store_est_time_prep_per_item_{name}" for name in STATISTICS)
WEEKDAY_PROFILE = tuple(
    f"store_day_of_week_est_time_prep_per_item_{name}" for name in STATISTICS
)
CATEGORY_PROFILE = tuple(
    f"category_est_time_prep_per_item_{name}" for name in STATISTICS
)

# Maps each total preparation time estimate to the per-item statistic it is derived from.
TOTAL_PREP_ESTIMATES = {
    "store_est_median_total_prep_time": "store_est_time_prep_per_item_median",
    "store_est_mean_total_prep_time": "store_est_time_prep_per_item_mean",
    "store_day_median_total_prep_time": "store_day_of_week_est_time_prep_per_item_median",
    "store_day_mean_total_prep_time": "store_day_of_week_est_time_prep_per_item_mean",
}

_PREP_TIME_COLUMNS = ("order_id", *STORE_WEEKDAY_KEYS, "prep")
_HAS_USABLE_PREP = "store_id IS NOT NULL AND prep > 0"


def prep_times(orders: DataFrame) -> DataFrame:
    """Return order ID, store, weekday and ``prep`` for orders with a store and positive prep."""
    enriched = orders.withColumns(
        {"prep": prep_seconds_per_item(), **calendar_columns()}
    )
    return enriched.where(_HAS_USABLE_PREP).select(*_PREP_TIME_COLUMNS)


def store_profiles(orders: DataFrame) -> DataFrame:
    """Summarise per-item preparation time by store, after trimming outliers."""
    grouped = GroupedValues.of(prep_times(orders), STORE_KEYS, "prep")
    return _rename_statistics(grouped.trimmed().describe(), STORE_PROFILE)


def store_weekday_profiles(orders: DataFrame) -> DataFrame:
    """Summarise per-item preparation time by store and weekday, including outliers."""
    grouped = GroupedValues.of(prep_times(orders), STORE_WEEKDAY_KEYS, "prep")
    return _rename_statistics(grouped.describe(), WEEKDAY_PROFILE)


def combined_profiles(orders: DataFrame) -> DataFrame:
    """Return both store profiles in one row per store and weekday, so orders need only one join."""
    return _combined_profiles(
        GroupedValues.of(prep_times(orders), STORE_KEYS, "prep", [WEEKDAY])
    )


def category_profiles(orders: DataFrame) -> DataFrame:
    """Summarise per-item preparation time by cleaned category, after trimming outliers."""
    return _category_profiles(prep_times(orders), fit_categories(orders))


def category_profiles_by_store(orders: DataFrame) -> DataFrame:
    """Return each store's category and its profile, if any, so orders need only one join."""
    return _with_category_profile(prep_times(orders), fit_categories(orders), "inner")


@dataclass(frozen=True)
class StoreStatistics:
    """Store-level inputs to the feature table, computed in one scan of the orders.

    ``times`` holds the materialized :func:`prep_times`. ``counts`` has the number of orders, usable
    or not, by store, weekday and category; all downstream steps use it to detect hot keys.
    """

    times: DataFrame
    counts: DataFrame
    n_orders: int

    @classmethod
    def of(cls, orders: DataFrame) -> StoreStatistics:
        """Materialize the required columns, and also the counts if any store could be a hot key."""
        enriched = orders.withColumns(
            {"prep": prep_seconds_per_item(), **calendar_columns()}
        )
        facts, (n_orders,) = materialize_with_metrics(
            enriched.select(*_PREP_TIME_COLUMNS, CATEGORY), "count(*)"
        )
        counts = facts.groupBy(*STORE_WEEKDAY_KEYS, CATEGORY).count()
        if n_orders > rows_per_task(orders.sparkSession):
            counts = materialize(counts)
        return cls(
            facts.where(_HAS_USABLE_PREP).select(*_PREP_TIME_COLUMNS), counts, n_orders
        )

    def profiles(self, with_category_profile: bool = False) -> DataFrame:
        """Return :func:`combined_profiles` with the store category and, optionally, its profile."""
        stores = store_categories_from_counts(self.counts)
        if with_category_profile:
            stores = _with_category_profile(
                self.times, Lookup(stores, STORE_KEYS), "left"
            )
        grouped = GroupedValues.of(
            self.times, STORE_KEYS, "prep", [WEEKDAY], self.counts, self.n_orders
        )
        return _combined_profiles(grouped).join(stores, "store_id", "left")


def approximate_category_profiles(orders: DataFrame) -> DataFrame:
    """Compute trimmed category profiles with exact moments and an approximate median."""
    times = _category_prep_times(prep_times(orders), fit_categories(orders))
    trimmed = trim_outliers(times, CATEGORY_KEYS, "prep")
    return trimmed.groupBy(*CATEGORY_KEYS).agg(
        F.count("*").alias("n_orders"),
        mean("prep").alias("prep_mean"),
        sample_stddev("prep").alias("prep_std"),
        approximate_median("prep").alias("approx_median"),
    )


def approximate_weekday_medians(orders: DataFrame) -> DataFrame:
    """Compute the approximate median preparation time per store and weekday in a single scan."""
    return (
        prep_times(orders)
        .groupBy(*STORE_WEEKDAY_KEYS)
        .agg(
            F.count("*").alias("n_orders"),
            approximate_median("prep").alias("approx_median"),
        )
    )


def total_prep_columns() -> dict[str, Column]:
    """Return columns multiplying the item count by both store profiles' per-item statistics."""
    return {
        estimate: F.col("total_items") * F.col(per_item)
        for estimate, per_item in TOTAL_PREP_ESTIMATES.items()
    }


def _combined_profiles(grouped: GroupedValues) -> DataFrame:
    by_store, by_weekday = run_concurrently(
        grouped.small.sparkSession,
        lambda: _rename_statistics(grouped.trimmed().describe(), STORE_PROFILE),
        lambda: _rename_statistics(grouped.describe(WEEKDAY), WEEKDAY_PROFILE),
    )
    return by_store.drop("n_orders").join(by_weekday.drop("n_orders"), "store_id")


def _category_profiles(times: DataFrame, categories: Lookup) -> DataFrame:
    grouped = GroupedValues.of(
        _category_prep_times(times, categories), CATEGORY_KEYS, "prep"
    )
    return _rename_statistics(grouped.trimmed().describe(), CATEGORY_PROFILE)


def _with_category_profile(times: DataFrame, categories: Lookup, how: str) -> DataFrame:
    by_category = Lookup(
        _category_profiles(times, categories).drop("n_orders"), CATEGORY_KEYS
    )
    return by_category.attach(categories.table, how, spread_by="store_id")


def _category_prep_times(times: DataFrame, categories: Lookup) -> DataFrame:
    times = categories.attach(times).select("order_id", CLEAN_CATEGORY, "prep")
    # The result is read several times, so materialize it to avoid repeating a costly shuffle join.
    return times if categories.is_small else materialize(times)


def _rename_statistics(summary: DataFrame, names: Sequence[str]) -> DataFrame:
    return summary.withColumnsRenamed(dict(zip(STATISTICS, names, strict=True)))
