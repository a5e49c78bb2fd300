"""Ingest the raw CSV export and run the end-to-end pipeline from export to feature files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mealclock.plans.features import build_features
from mealclock.runtime import run_concurrently, materialize, ensure_min_parallelism
from mealclock.schema import ORDERS
from mealclock.sources.export import (
    QUARANTINE_SCHEMA,
    ORDERS_WITH_LINEAGE_SCHEMA,
    QUARANTINE_WITH_LINEAGE_SCHEMA,
    get_accepted_orders,
    fingerprint_files,
    parse_lines,
    read_export_files,
    get_rejected_lines,
)
from mealclock.sources.feature_files import FeatureFiles, write_feature_files
from mealclock.sources.stored_table import StoredTable
from mealclock.sources.versions import VersionedFolder


@dataclass(frozen=True)
class IngestTables:
    """The output tables of an ingest run: typed orders and quarantined lines."""

    orders: StoredTable
    quarantine: StoredTable

    @classmethod
    def at(
        cls, spark: SparkSession, output_dir: str, with_lineage: bool = False
    ) -> IngestTables:
        """Return the tables under ``output_dir``, optionally with source lineage columns."""
        orders_schema, quarantine_schema = (
            (ORDERS_WITH_LINEAGE_SCHEMA, QUARANTINE_WITH_LINEAGE_SCHEMA)
            if with_lineage
            else (ORDERS, QUARANTINE_SCHEMA)
        )
        return cls(
            StoredTable(spark, f"{output_dir}/orders", orders_schema),
            StoredTable(spark, f"{output_dir}/quarantine", quarantine_schema),
        )


def ingest_export(lines: DataFrame, output_dir: str) -> IngestTables:
    """Load export lines into ``output_dir``, overwriting any previous load."""
    tables = IngestTables.at(
        lines.sparkSession, output_dir, "line_number" in lines.columns
    )
    parsed = materialize(parse_lines(ensure_min_parallelism(lines, "line_id")))
    run_concurrently(
        lines.sparkSession,
        lambda: tables.orders.replace(
            get_accepted_orders(parsed, tables.orders.schema)
        ),
        lambda: tables.quarantine.replace(get_rejected_lines(parsed).hint("rebalance")),
    )
    return tables


def ingest_export_folder(
    spark: SparkSession, input_dir: str, output_dir: str
) -> IngestTables:
    """Load a folder of CSV files. Orders and rejected lines keep their source file and line number.

    An order's id is its global line number across all files, so ids are deterministic.
    """
    return ingest_export(read_export_files(spark, input_dir), output_dir)


def export_to_features(
    lines: DataFrame, output_dir: str, as_of: datetime | None = None
) -> FeatureFiles:
    """Load export lines and write the resulting feature files to ``<output_dir>/features``."""
    return _write_features(ingest_export(lines, output_dir), output_dir, as_of)


def export_files_to_features(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: datetime | None = None
) -> FeatureFiles:
    """Run a resumable version of :func:`export_to_features` on CSV files.

    Each step publishes its output only on completion. A restart skips the load if the orders
    table already holds the data from exactly these files.
    """
    tables = IngestTables.at(spark, output_dir)
    load_log = VersionedFolder(spark, f"{output_dir}/loads")
    fingerprint = fingerprint_files(spark, input_dir)

    def build_manifest() -> dict[str, int | None]:
        return {"files": fingerprint, "orders_version": tables.orders.version()}

    if not load_log.latest_version() or load_log.manifest() != build_manifest():
        ingest_export_folder(spark, input_dir, output_dir)
        load_log.publish(build_manifest())
    return _write_features(tables, output_dir, as_of)


def _write_features(
    tables: IngestTables, output_dir: str, as_of: datetime | None
) -> FeatureFiles:
    orders = tables.orders.read()
    path = f"{output_dir}/features"
    write_feature_files(build_features(orders).wide_text(), path, as_of)
    return FeatureFiles.read(orders.sparkSession, path)
