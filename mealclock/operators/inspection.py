"""Data profiling: column statistics, row previews and histograms."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mealclock.functions.aggregates import mean, population_deviation
from mealclock.operators.lookup import fill_missing_keys

PREVIEW_ROWS = 5
HISTOGRAM_BINS = 25


def preview(orders: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the ``n`` orders with the lowest IDs."""
    return orders.orderBy("order_id").limit(n)


def find_rows(df: DataFrame, lookups: Mapping[str, Mapping[str, Any]]) -> DataFrame:
    """Run named equality lookups in one scan; a row appears once per ``lookup`` it matches."""
    predicates = {
        name: reduce(
            and_, (F.col(column) == value for column, value in criteria.items())
        )
        for name, criteria in lookups.items()
    }
    matches = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in predicates.items()))
    )
    return df.where(reduce(or_, predicates.values())).withColumn(
        "lookup", F.explode(matches)
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, and exact null and distinct counts.

    A single scan unpivots each cell into a narrow row with one value column per data type.
    Partial aggregation counts duplicates before the shuffle, so frequent values add little cost.
    """
    dtypes = sorted({dtype for _, dtype in df.dtypes})
    value_cols = {dtype: f"slot_{index}" for index, dtype in enumerate(dtypes)}

    def build_struct(position: int, name: str, dtype: str) -> str:
        fields = (
            f"{f'`{name}`' if col_type == dtype else f'CAST(NULL AS {col_type})'} AS {value_col}"
            for col_type, value_col in value_cols.items()
        )
        return f"struct({position} AS position, `{name}` IS NULL AS missing, {', '.join(fields)})"

    structs = ", ".join(build_struct(i, *column) for i, column in enumerate(df.dtypes))
    counts = (
        df.selectExpr(f"inline(array({structs}))")
        .groupBy("position", "missing", *value_cols.values())
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("missing"), F.col("count"))).alias("n_missing"),
            F.count_if(~F.col("missing")).alias("n_distinct"),
        )
    )
    columns = ((i, *column) for i, column in enumerate(df.dtypes))
    schema = "position int, column_name string, data_type string"
    return fill_missing_keys(counts, columns, schema).drop("position")


def with_overall_z_scores(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``z_score``, based on the overall mean and population standard deviation."""
    return df.withColumn(
        "z_score", _z_score(F.col(value_col), _distribution_stats(df, value_col))
    )


def z_score_histogram(
    df: DataFrame, value_col: str, n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count rows in equal-width bins from the minimum to the maximum, with edges as z-scores.

    Empty bins are included. The result is empty if there are fewer than two distinct values.
    """
    stats = _distribution_stats(df, value_col)
    low, value_range = (
        (stats.low, stats.high - stats.low) if stats.deviation else (0.0, 0.0)
    )
    bin_index = (
        F.floor(F.try_divide(n_bins * (F.col(value_col) - low), F.lit(value_range))) + 1
    )
    counts = df.groupBy(
        F.least(bin_index, F.lit(n_bins)).cast("int").alias("bin")
    ).count()
    bins = [(i,) for i in range(1, n_bins + 1)] if value_range else []
    return fill_missing_keys(counts, bins, "bin int").select(
        "bin",
        _z_score(low + (F.col("bin") - 1) * value_range / n_bins, stats).alias("z_low"),
        _z_score(low + F.col("bin") * value_range / n_bins, stats).alias("z_high"),
        F.col("count").alias("n_orders"),
    )


def _distribution_stats(df: DataFrame, value_col: str) -> Row:
    return df.agg(
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        mean(value_col).alias("mean"),
        population_deviation(value_col).alias("deviation"),
    ).first()


def _z_score(value: Column, stats: Row) -> Column:
    return F.try_divide(value - stats.mean, F.lit(stats.deviation).cast("double"))
