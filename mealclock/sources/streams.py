"""Parquet streaming sources that monitor a landing directory or replay a stored table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mealclock.runtime import scratch_folder
from mealclock.schema import require_columns
from mealclock.sources.tables import conform_to_schema

BATCH_BYTES = 8 * 1024**3
REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``.

    A micro-batch contains whole files totalling at most ``max_batch_bytes``, or one larger file.
    """
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return conform_to_schema(reader.parquet(path), schema)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    n_batches: int = REPLAY_BATCHES,
    max_batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay a stored table as a stream to backfill a streaming job.

    Produces about ``n_batches`` micro-batches, or more if ``max_batch_bytes`` requires it. A table
    with enough files is read in place; otherwise it is first copied into smaller files, preserving
    row order.
    """
    df = spark.read.parquet(path)
    require_columns(df, schema.names, path)
    n_files, n_bytes = _get_file_count_and_size(spark, path)
    if n_files < max(n_batches, 2):
        path = scratch_folder(spark, "replay")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            path
        )
        n_files, n_bytes = _get_file_count_and_size(spark, path)
    # Add half the average file size, so that slightly uneven files do not cause an extra batch.
    target_batch_bytes = math.ceil(n_bytes / n_batches + n_bytes / n_files / 2)
    return read_parquet_stream(
        spark, path, schema, min(target_batch_bytes, max_batch_bytes)
    )


def _get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("count(*)", "sum(length)")
        .first()
    )
