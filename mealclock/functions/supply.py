"""Courier supply and demand features, per order and relative to hourly means."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from mealclock.functions.numbers import finite_or_null, safe_divide
from mealclock.schema import BUSY, ONSHIFT, OUTSTANDING

SUPPLY_COLUMNS = (
    "available_dashers",
    "orders_without_dashers",
    "available_to_outstanding",
    "busy_to_onshift",
    "busy_to_outstanding",
    "onshift_to_outstanding",
)

HOURLY_GRAINS = ("market_hour", "hour")

RELATIVE_LOAD_COLUMNS = tuple(
    f"{grain}_{measure}"
    for grain in HOURLY_GRAINS
    for measure in (
        "onshift_outs_avg",
        "onshift_to_outstanding_abd",
        "busy_outs_avg",
        "busy_to_outstanding_abd",
        "outs_order_abd",
        "busy_dasher_abd",
    )
)


@dataclass(frozen=True)
class RatioFillValues:
    """Fill values for two of the ratios, used when a nonzero numerator is divided by zero."""

    available_to_outstanding: float | None = None
    busy_to_onshift: float | None = None


def available_couriers() -> Column:
    """Return on-shift minus busy couriers; negative if the source counts are inconsistent."""
    return finite_or_null(F.col(ONSHIFT) - F.col(BUSY))


def supply_columns(fill_values: RatioFillValues) -> dict[str, Column]:
    """Return two differences and four ratios of courier and outstanding order counts.

    0 / 0 yields NULL, except in ``busy_to_outstanding``, which is never NULL.
    Despite its established name, ``busy_to_onshift`` is on-shift couriers divided by busy couriers.
    """
    onshift = F.col(ONSHIFT)
    available = available_couriers()
    return {
        "available_dashers": available,
        "orders_without_dashers": finite_or_null(F.col(OUTSTANDING) - onshift),
        "available_to_outstanding": _divide_with_fill(
            available, OUTSTANDING, fill_values.available_to_outstanding
        ),
        "busy_to_onshift": _divide_with_fill(
            onshift, BUSY, fill_values.busy_to_onshift
        ),
        "busy_to_outstanding": F.coalesce(safe_divide(BUSY, OUTSTANDING), F.lit(0.0)),
        "onshift_to_outstanding": _divide_with_fill(onshift, OUTSTANDING, 0.0),
    }


def relative_load_columns() -> dict[str, Column]:
    """Return each order's load relative to the hourly mean, both per market and overall.

    The input must already contain the supply columns and the hourly load means.
    """
    columns = {}
    for grain in HOURLY_GRAINS:
        mean_demand_col = f"{grain}_mean_{OUTSTANDING}"
        for name, courier_col in (("onshift", ONSHIFT), ("busy", BUSY)):
            ratio_col = f"{name}_to_outstanding"
            baseline_ratio = F.try_divide(
                f"{grain}_mean_{courier_col}", mean_demand_col
            )
            columns[f"{grain}_{name}_outs_avg"] = baseline_ratio
            columns[f"{grain}_{ratio_col}_abd"] = F.try_divide(
                ratio_col, baseline_ratio
            )
        columns[f"{grain}_outs_order_abd"] = F.try_divide(OUTSTANDING, mean_demand_col)
        columns[f"{grain}_busy_dasher_abd"] = F.try_divide(BUSY, f"{grain}_mean_{BUSY}")
    return columns


def _divide_with_fill(
    numerator: Column, denominator: str, fill_value: float | None
) -> Column:
    is_unbounded = (F.col(denominator) == 0) & (numerator != 0)
    return F.when(is_unbounded, fill_value).otherwise(
        safe_divide(numerator, denominator)
    )
