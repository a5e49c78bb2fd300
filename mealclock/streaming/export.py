"""Streaming ingestion of export lines, with a quarantine table and per-file audit counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mealclock.plans.ingest import IngestTables
from mealclock.runtime import run_concurrently, materialize
from mealclock.sources.export import (
    get_accepted_orders,
    parse_lines,
    get_rejected_lines,
)
from mealclock.sources.stored_table import StoredTable
from mealclock.streaming.sinks import upsert_batch, start_stream

AUDIT_SCHEMA = (
    "file_name string, n_lines long, n_skipped long, n_rejected long, n_accepted long, "
    "latest_created_at timestamp_ntz"
)

_STATUSES = ("skipped", "rejected", "accepted")


def ingest_lines(
    lines: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append to ``orders`` and ``quarantine`` in ``output_dir``, and upsert into ``audit``."""
    spark = lines.sparkSession
    tables = IngestTables.at(spark, output_dir)
    audit = StoredTable(spark, f"{output_dir}/audit", AUDIT_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(batch)
        run_concurrently(
            spark,
            lambda: tables.orders.append(get_accepted_orders(parsed), batch_id),
            lambda: tables.quarantine.append(get_rejected_lines(parsed), batch_id),
            lambda: upsert_batch(
                audit, _build_audit_entries(parsed), ["file_name"], _add_up, batch_id
            ),
        )

    return start_stream(parse_lines(lines), output_dir, write_batch, trigger_interval)


def _build_audit_entries(parsed: DataFrame) -> DataFrame:
    return parsed.selectExpr(
        "file_name",
        "1L AS n_lines",
        *(f"bigint(status = '{status}') AS n_{status}" for status in _STATUSES),
        "if(status = 'accepted', created_at, NULL) AS latest_created_at",
    )


def _add_up(entries: DataFrame) -> DataFrame:
    counts = (
        F.sum(f"n_{suffix}").alias(f"n_{suffix}") for suffix in ("lines", *_STATUSES)
    )
    latest_created_at = F.max("latest_created_at").alias("latest_created_at")
    return entries.groupBy("file_name").agg(*counts, latest_created_at)
