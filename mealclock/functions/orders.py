"""Per-order column expressions for durations and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mealclock.functions.numbers import finite_or_null
from mealclock.schema import HOUR, WEEKDAY

ONE_DAY_SECONDS = 86400
LATE_THRESHOLD_SECONDS = 3600


def duration() -> Column:
    """Return the wall-clock seconds from order creation to delivery.

    The timezone-naive timestamps are subtracted directly. ``timestamp_diff`` would first interpret
    them in the session time zone, which shifts timestamps that fall in a DST transition.
    """
    return F.expr("double(CAST(actual_delivery_time - created_at AS DECIMAL(18, 6)))")


def estimated_non_prep_seconds() -> Column:
    """Return the estimated order placement time plus driving time, in seconds."""
    return finite_or_null(
        F.col("estimated_order_place_duration")
        + F.col("estimated_store_to_consumer_driving_duration")
    )


def prep_seconds_per_item() -> Column:
    """Return the implied preparation seconds per item, or NULL for an order without items."""
    return F.try_divide(duration() - estimated_non_prep_seconds(), "total_items")


def has_plausible_duration() -> Column:
    """Return true if the duration exceeds the estimated non-prep time and is under one day."""
    seconds = duration()
    return (seconds > estimated_non_prep_seconds()) & (seconds < ONE_DAY_SECONDS)


def is_late(duration_col: str) -> Column:
    """Return true if ``duration_col``, in seconds, exceeds one hour."""
    return F.col(duration_col) > LATE_THRESHOLD_SECONDS


def calendar_columns() -> dict[str, Column]:
    """Return the hour of day (0 to 23) and weekday (Monday is 0) when the order was placed."""
    return {HOUR: F.hour("created_at"), WEEKDAY: F.weekday("created_at")}
