"""Idempotent streaming sinks that provide exactly-once writes across restarts.

Each stream checkpoints to ``<output_dir>/progress``. On restart it replays the in-flight batch,
and any table that has already committed that batch skips it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mealclock.operators.lookup import Lookup
from mealclock.runtime import materialize, short_lived_results
from mealclock.sources.stored_table import StoredTable


def start_stream(
    stream: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs a micro-batch every ``trigger_interval``, such as ``"1 minute"``.

    If the interval is ``None``, the query processes all available data and then stops.
    """

    def write_and_release(batch: DataFrame, batch_id: int) -> None:
        with short_lived_results():
            write_batch(batch, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(write_and_release)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def start_stateful_stream(
    stream: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that deduplicates or aggregates; see :func:`start_stream`.

    Spark updates the state store as a batch is computed, so each batch is materialized exactly
    once, even if ``write_batch`` then skips it or reads it several times.
    """

    def materialize_and_write(batch: DataFrame, batch_id: int) -> None:
        write_batch(materialize(batch), batch_id)

    return start_stream(
        stream, output_dir, materialize_and_write, trigger_interval, output_mode
    )


def upsert_batch(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    merge_rows: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Upsert ``batch``, using ``merge_rows`` to reduce existing and new rows to one per key."""
    if table.has_batch(batch_id):
        return
    changes = Lookup(merge_rows(batch), keys)
    edit = table.edit(changes)
    edit.commit(merge_rows(edit.before.unionByName(changes.table)), batch_id)


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate by ``order_id``, no matter how late a duplicate arrives.

    There is no watermark, so state retains every ID seen. Use RocksDB for long-running streams.
    """
    return orders.dropDuplicates(["order_id"])
