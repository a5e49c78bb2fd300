"""Order ingestion queries for the raw CSV export and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealclock.plans.history import OrderHistory
from mealclock.plans.ingest import export_to_features, ingest_export
from mealclock.runtime import scratch_folder, ensure_min_parallelism
from mealclock.schema import ORDERS
from mealclock.sources.export import parse_lines, get_rejected_lines
from mealclock.sources.tables import read_deliveries, read_export_lines, read_order_feed


def ingest_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export, quarantine invalid lines, and read back the typed orders."""
    lines = read_export_lines(spark, data_dir)
    return ingest_export(lines, scratch_folder(spark, "ingest")).orders.read()


def validate_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines that ingestion would reject, with the reason and invalid field."""
    lines = ensure_min_parallelism(read_export_lines(spark, data_dir), "line_id")
    return get_rejected_lines(parse_lines(lines)).drop("line_text")


def export_to_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw export to versioned CSV feature files and read them back."""
    lines = read_export_lines(spark, data_dir)
    return export_to_features(
        lines, scratch_folder(spark, "export-features")
    ).with_active_dummies()


def merge_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history, upsert the feed into it, and return every order with its ``origin``."""
    history = OrderHistory(spark, scratch_folder(spark, "history"))
    history.start(read_deliveries(spark, data_dir))
    history.merge(read_order_feed(spark, data_dir))
    return history.orders.read().select(*ORDERS.names, "origin")


def refresh_store_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store profiles, refresh those ``touched`` by the feed, and return all profiles."""
    history = OrderHistory(spark, scratch_folder(spark, "history"))
    history.start(read_deliveries(spark, data_dir), with_profiles=True)
    history.merge(read_order_feed(spark, data_dir))
    return history.profiles.read()
