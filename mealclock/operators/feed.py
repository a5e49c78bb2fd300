"""Deduplication of the change feed to the latest version of each order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealclock.schema import ORDER_FIELDS

# Versions are ordered by these columns, regardless of arrival order.
VERSION_COLUMNS = ("updated_at", "message_id")


def latest(columns: Sequence[str]) -> Column:
    """Aggregate the version and ``columns`` of a group's latest row into a ``latest`` struct.

    A row with a NULL version sorts before any message. Partial aggregation reduces each partition
    to one row per order before the shuffle, no matter how often an order was updated.
    """
    record = F.struct(*VERSION_COLUMNS, *columns)
    return F.max_by(record, F.struct(*VERSION_COLUMNS)).alias("latest")


def latest_messages(
    feed: DataFrame, columns: Sequence[str] = tuple(ORDER_FIELDS.names)
) -> DataFrame:
    """Return the version and ``columns`` of the latest message for each order."""
    return feed.groupBy("order_id").agg(latest(columns)).select("order_id", "latest.*")
