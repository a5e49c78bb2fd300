"""Mean courier and order load by market and time period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealclock.functions.orders import calendar_columns
from mealclock.functions.supply import (
    HOURLY_GRAINS,
    RatioFillValues,
    relative_load_columns,
    available_couriers,
    supply_columns,
)
from mealclock.operators.lookup import Lookup
from mealclock.schema import HOUR, LOAD_COLUMNS, ONSHIFT, WEEKDAY

HOURLY_KEYS = ("market_id", HOUR)
WEEKDAY_KEYS = ("market_id", WEEKDAY)

WEEKDAY_GRAINS = ("market_day", "created_day")

HOURLY_MEANS = tuple(
    f"{grain}_mean_{load}" for grain in HOURLY_GRAINS for load in LOAD_COLUMNS
)
WEEKDAY_MEANS = tuple(
    f"{grain}_mean_{load}" for grain in WEEKDAY_GRAINS for load in LOAD_COLUMNS
)


def ratio_fill(history: DataFrame) -> RatioFillValues:
    """Return fill values for infinite ratios.

    These are the available and on-shift courier counts of the second order by ``order_id``.
    """
    first_two = (
        history.orderBy("order_id")
        .limit(2)
        .select(available_couriers(), ONSHIFT)
        .collect()
    )
    return RatioFillValues(*first_two[1]) if len(first_two) == 2 else RatioFillValues()


def hourly_load(orders: DataFrame) -> DataFrame:
    """Compute the mean load per market and hour, along with the hourly mean across all orders.

    Orders with a NULL market count towards the overall hourly mean but get no output row.
    """
    return _select_period_means(_load_means(orders, HOUR), HOUR, HOURLY_MEANS)


def weekday_load(orders: DataFrame) -> DataFrame:
    """Compute the mean load per market and weekday, along with the weekday mean across markets."""
    return _select_period_means(_load_means(orders, WEEKDAY), WEEKDAY, WEEKDAY_MEANS)


def hourly_and_weekday_load(orders: DataFrame) -> list[Lookup]:
    """Build lookups of the :func:`hourly_load` and :func:`weekday_load` means in one scan."""
    combined = Lookup(_load_means(orders, HOUR, WEEKDAY), ["market_id", HOUR, WEEKDAY])
    return [
        combined.part(
            _select_period_means(combined.table, period, aliases).drop("n_orders"),
            ["market_id", period],
        )
        for period, aliases in ((HOUR, HOURLY_MEANS), (WEEKDAY, WEEKDAY_MEANS))
    ]


def with_relative_load(
    orders: DataFrame,
    hourly: Lookup,
    fill_values: RatioFillValues = RatioFillValues(),
    how: str = "inner",
) -> DataFrame:
    """Add calendar and supply columns, the hourly mean load and each order's ratios to it."""
    calendar_df = orders.withColumns(calendar_columns())
    return (
        hourly.attach(calendar_df, how)
        .withColumns(supply_columns(fill_values))
        .withColumns(relative_load_columns())
    )


def _load_means(orders: DataFrame, *periods: str) -> DataFrame:
    """Compute the order count and ``local`` and ``overall`` mean load per market and period.

    Each period is a separate grouping set. Overall means are rolled up from the per-market sums
    and counts. Orders with a NULL market contribute only to the hourly means.
    """
    market_totals = (
        orders.where("created_at IS NOT NULL")
        .withColumns(calendar_columns())
        .groupingSets(
            [["market_id", period] for period in periods], "market_id", *periods
        )
        .agg(
            F.count("*").alias("n_orders"),
            *(F.sum(load).alias(f"sum_{load}") for load in LOAD_COLUMNS),
            *(F.count(load).alias(f"n_{load}") for load in LOAD_COLUMNS),
        )
    )
    if WEEKDAY in periods:
        market_totals = market_totals.where(
            f"market_id IS NOT NULL OR {WEEKDAY} IS NULL"
        )
    window = f"OVER (PARTITION BY {', '.join(periods)})"
    return market_totals.selectExpr(
        "market_id",
        *periods,
        "n_orders",
        *(f"try_divide(sum_{load}, n_{load}) AS local_{load}" for load in LOAD_COLUMNS),
        *(
            f"try_divide(sum(sum_{load}) {window}, sum(n_{load}) {window}) AS overall_{load}"
            for load in LOAD_COLUMNS
        ),
    ).where("market_id IS NOT NULL")


def _select_period_means(
    means: DataFrame, period: str, aliases: Sequence[str]
) -> DataFrame:
    """Select one period's rows from :func:`_load_means`, aliasing local then overall means."""
    columns = (
        f"{grain}_{load}" for grain in ("local", "overall") for load in LOAD_COLUMNS
    )
    renamed = (
        f"{column} AS {alias}" for column, alias in zip(columns, aliases, strict=True)
    )
    return means.where(F.isnotnull(period)).selectExpr(
        "market_id", period, "n_orders", *renamed
    )
