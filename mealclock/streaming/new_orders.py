"""Streaming jobs on newly placed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mealclock.functions.numbers import all_not_null
from mealclock.functions.orders import calendar_columns
from mealclock.functions.supply import RELATIVE_LOAD_COLUMNS
from mealclock.operators.load import HOURLY_KEYS, hourly_load, with_relative_load
from mealclock.operators.lookup import Lookup
from mealclock.plans.ensemble import OrderBooster
from mealclock.schema import LOAD_COLUMNS
from mealclock.sources.stored_table import StoredTable
from mealclock.streaming.sinks import deduplicate_orders, start_stateful_stream

ABUNDANCES_SCHEMA = ", ".join(
    ["order_id long", *(f"{name} double" for name in RELATIVE_LOAD_COLUMNS)]
)
ESTIMATES_SCHEMA = "order_id long, scored boolean, prediction double"


def track_hourly_load(
    orders: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the mean load per market and hour of day in ``<output_dir>/hourly_load``."""
    means = (
        deduplicate_orders(orders.where(all_not_null(["market_id", "created_at"])))
        .withColumns(calendar_columns())
        .groupBy(*HOURLY_KEYS)
        .agg(
            F.count("*").alias("n_orders"),
            *(F.avg(name).alias(f"market_hour_mean_{name}") for name in LOAD_COLUMNS),
        )
    )
    table = StoredTable(
        orders.sparkSession, f"{output_dir}/hourly_load", means.schema.toNullable()
    )
    return start_stateful_stream(
        means, output_dir, table.replace, trigger_interval, output_mode="complete"
    )


def track_relative_load(
    orders: DataFrame,
    history: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each order's load, relative to the hourly load in ``history``, to ``abundances``."""
    hourly_lookup = Lookup(hourly_load(history), HOURLY_KEYS)
    table = StoredTable(
        orders.sparkSession, f"{output_dir}/abundances", ABUNDANCES_SCHEMA
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(with_relative_load(batch, hourly_lookup), batch_id)

    return start_stateful_stream(
        deduplicate_orders(orders), output_dir, write_batch, trigger_interval
    )


def score_new_orders(
    orders: DataFrame,
    model_dir: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score each order with the booster in ``model_dir`` and append the result to ``estimates``."""
    booster = OrderBooster.load(orders.sparkSession, model_dir)
    table = StoredTable(
        orders.sparkSession, f"{output_dir}/estimates", ESTIMATES_SCHEMA
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(booster.estimate(batch), batch_id)

    return start_stateful_stream(
        deduplicate_orders(orders), output_dir, write_batch, trigger_interval
    )
