"""Read the raw CSV order export, number its lines, and parse or reject each one.

Spark's CSV reader is too permissive for this. It repairs malformed quoting, accepts ``1e3`` and
``Inf`` as numbers, rejects ``3.0`` as an integer, and cannot report which field is invalid. So
lines are read as text and validated against the declared schema with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StructType,
    TimestampNTZType,
)

from mealclock.operators.lookup import Lookup
from mealclock.runtime import prevent_filter_pushdown, materialize
from mealclock.schema import ORDER_FIELDS, ORDERS
from mealclock.sources.tables import conform_to_schema

QUARANTINE_SCHEMA = "line_id bigint, file_name string, reason string, bad_column string, line_text string"
# Schema variants for lines read from files, which also have a line number within their file.
ORDERS_WITH_LINEAGE_SCHEMA = (
    StructType(list(ORDERS)).add("file_name", "string").add("line_number", "long")
)
QUARANTINE_WITH_LINEAGE_SCHEMA = f"{QUARANTINE_SCHEMA}, line_number bigint"

# Strings that represent a missing value in an export.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_HEADER_PATTERN = rf'\A("?){ORDER_FIELDS.names[0]}\1(?:,|\z)'

# Accepted format for each data type. The first capture group is the part that is cast.
_VALUE_PATTERNS = {
    LongType(): r"\A(-?[0-9]++)(?:\.0++)?\z",
    DoubleType(): r"\A(-?[0-9]++(?:\.[0-9]++)?)\z",
    TimestampNTZType(): r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\z",
}


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at ``path`` as lines with ``line_id``, ``file_name`` and ``line_text``.

    ``line_id`` counts from 1 across all files in path order, and ``line_number`` from 1 within
    each file, regardless of how Spark splits them. Only one row per file split is sorted; the
    lines themselves are not shuffled.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(path).selectExpr(
            *(f"_metadata.{name}" for name in split_keys),
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
    )
    # Spark returns paths as URIs, where a plus sign is literal and must not decode to a space.
    file_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))

    def compute_offset(window: WindowSpec) -> Column:
        return F.sum("n_lines").over(window) - F.col("n_lines") + 1 - F.col("first")

    offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("n_lines"), F.min("position").alias("first"))
        .select(
            *split_keys,
            F.substring_index(file_path, "/", -1).alias("file_name"),
            compute_offset(Window.orderBy(file_path, "file_block_start")).alias(
                "overall"
            ),
            compute_offset(
                Window.partitionBy("file_path").orderBy("file_block_start")
            ).alias("in_file"),
        )
    )
    return (
        Lookup(offsets, split_keys)
        .attach(lines, spread_by="position")
        .selectExpr(
            "position + overall AS line_id",
            "file_name",
            "line_text",
            "position + in_file AS line_number",
        )
    )


def fingerprint_files(spark: SparkSession, path: str) -> int | None:
    """Return a hash that changes when a file at ``path`` is added, removed or modified."""
    files = spark.read.format("binaryFile").load(path)
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed order fields and a ``status`` (skipped, rejected or accepted).

    Null lines, empty lines and headers are skipped. A rejected line keeps its text and has a
    ``reason``: ``field_count`` for malformed quoting or a wrong number of fields, otherwise
    ``bad_time`` or ``bad_number``, with the leftmost invalid field as ``bad_column``.
    """
    line = F.col("line_text")
    raw_fields = {
        field.name: F.get("fields", index) for index, field in enumerate(ORDER_FIELDS)
    }
    typed_fields = {
        field.name: _parse_field(raw_fields[field.name], field.dataType)
        for field in ORDER_FIELDS
    }
    bad_columns = (
        F.when(F.isnull(name) & F.isnotnull(text), name)
        for name, text in raw_fields.items()
    )
    timestamp_columns = [
        field.name for field in ORDER_FIELDS if field.dataType == TimestampNTZType()
    ]

    is_well_formed = F.equal_null(F.array_size("fields"), F.lit(len(ORDER_FIELDS)))
    reason = (
        F.when(~is_well_formed, "field_count")
        .when(F.col("bad_column").isin(timestamp_columns), "bad_time")
        .when(F.isnotnull("bad_column"), "bad_number")
    )
    status = (
        F.when(F.isnull(line) | (line == "") | line.rlike(_HEADER_PATTERN), "skipped")
        .when(F.isnotnull("reason"), "rejected")
        .otherwise("accepted")
    )
    return prevent_filter_pushdown(
        lines.withColumn("fields", _split_fields(line))
        .withColumns(typed_fields)
        .withColumn("bad_column", F.when(is_well_formed, F.coalesce(*bad_columns)))
        .withColumn("reason", reason)
        .withColumn("status", status)
        .withColumn("line_text", F.when(F.col("status") == "rejected", line))
        .drop("fields")
    )


def get_accepted_orders(parsed_df: DataFrame, schema: StructType = ORDERS) -> DataFrame:
    """Return the lines accepted by :func:`parse_lines`, with ``line_id`` as ``order_id``."""
    accepted_df = parsed_df.where("status = 'accepted'")
    return conform_to_schema(
        accepted_df.withColumnRenamed("line_id", "order_id"), schema
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`parse_lines`, with their source and rejection reason."""
    rejected_df = parsed_df.where("status = 'rejected'")
    optional_columns = {"line_number"} & set(parsed_df.columns)
    return rejected_df.select(
        "line_id", "file_name", "reason", "bad_column", "line_text", *optional_columns
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields (NULL if missing), or return NULL on malformed quoting."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(raw_fields, unquote)
    )
    return F.transform(fields, lambda text: F.when(~text.isin(*MISSING_MARKERS), text))


def _parse_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, or return NULL if it does not match the accepted format."""
    if data_type not in _VALUE_PATTERNS:
        return text
    return F.regexp_extract(text, _VALUE_PATTERNS[data_type], 1).try_cast(data_type)
