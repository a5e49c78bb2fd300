"""Readers for the Parquet input tables, with schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from mealclock import schema
from mealclock.functions.numbers import finite_or_null


def conform_to_schema(
    df: DataFrame, target_schema: StructType, source_name: str = "The input"
) -> DataFrame:
    """Select and cast the columns of ``target_schema``, replacing NaN and infinity with NULL.

    Every operator expects its input in this form, so apply it to tables from other sources.
    """
    schema.require_columns(df, target_schema.names, source_name)
    typed_df = df.selectExpr(
        *(
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in target_schema
        )
    )
    double_cols = [
        field.name for field in target_schema if isinstance(field.dataType, DoubleType)
    ]
    return typed_df.withColumns(
        {name: finite_or_null(F.col(name)) for name in double_cols}
    )


def read_table(spark: SparkSession, path: str, target_schema: StructType) -> DataFrame:
    """Read a Parquet file or directory and apply :func:`conform_to_schema`."""
    return conform_to_schema(spark.read.parquet(path), target_schema, path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order history, with one row per ``order_id``."""
    return read_table(spark, table_path(data_dir, "deliveries"), schema.ORDERS)


def read_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders awaiting an estimate, which may contain duplicates."""
    return read_table(spark, table_path(data_dir, "new_orders"), schema.NEW_ORDERS)


def read_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of full order records, which may be duplicated or out of order."""
    return read_table(spark, table_path(data_dir, "order_feed"), schema.ORDER_FEED)


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV export of orders, with one numbered line per row."""
    return read_table(spark, table_path(data_dir, "export_lines"), schema.EXPORT_LINES)


def read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of examples scored by earlier models, which may contain duplicates."""
    return read_table(
        spark, table_path(data_dir, "prediction_log"), schema.PREDICTION_LOG
    )
