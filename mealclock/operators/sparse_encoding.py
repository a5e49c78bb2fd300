"""One-hot encoding of high-cardinality columns into sparse vectors.

The vocabulary is a table that is joined to the input and never collected to the driver. Each row's
vector holds one entry per encoded column, regardless of cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from mealclock.operators.encoding import dummy_name
from mealclock.operators.lookup import Lookup
from mealclock.runtime import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    unique_column_name,
)
from mealclock.sources.versions import Bundle

# MLlib vector indices are 32-bit integers.
MAX_POSITIONS = 2**31 - 1


@dataclass(frozen=True)
class SparseVocabulary:
    """A materialized ``table`` of ``source_column``, ``value`` as a string, and ``position``.

    Positions run from 0 to ``size - 1``, ordered by source column. Within a column, integers sort
    numerically and strings by code point.
    """

    columns: Sequence[str]
    table: DataFrame
    size: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> SparseVocabulary:
        """Index every distinct non-null value of the integer and string ``columns`` in one scan."""
        dtypes = dict(df.dtypes)
        entries = (
            F.struct(
                F.lit(column_index).alias("family"),
                F.expr("NULL" if dtypes[name] == "string" else name)
                .cast("long")
                .alias("number"),
                F.col(name).cast("string").alias("value"),
            )
            for column_index, name in enumerate(columns)
        )
        values = (
            df.select(F.inline(F.array(*entries))).where("value IS NOT NULL").distinct()
        )
        source = F.lit(list(columns))[F.col("family")].alias("source_column")
        table, (size,) = materialize_with_metrics(
            _with_position(values).select(source, "value", "position"), "count(*)"
        )
        if size > MAX_POSITIONS:
            raise ValueError(
                f"{', '.join(columns)} have more values than a vector has positions"
            )
        return cls(list(columns), table, size)

    def encode(
        self, df: DataFrame, output_col: str = "features", names: str | None = None
    ) -> DataFrame:
        """Add the sparse vector ``output_col`` and an optional ``names`` column of active dummies.

        Null and out-of-vocabulary values produce no entry.
        """
        join_key = unique_column_name(df, "_value")
        position_cols = [
            unique_column_name(df, f"_position_{n}") for n in range(len(self.columns))
        ]

        def build_lookup(column: str, position_col: str) -> Lookup:
            column_vocab = self.table.where(F.col("source_column") == column)
            entries = column_vocab.selectExpr(
                f"value AS {join_key}", f"int(position) AS {position_col}"
            )
            return Lookup(entries, [join_key], stored=True)

        tasks = (
            partial(build_lookup, *pair)
            for pair in zip(self.columns, position_cols, strict=True)
        )
        for column, lookup in zip(
            self.columns, run_concurrently(df.sparkSession, *tasks), strict=True
        ):
            df = lookup.attach(
                df.withColumn(join_key, F.col(column).cast("string")), "left"
            ).drop(join_key)
        outputs = {
            output_col: _binary_sparse_vector(
                F.array_compact(F.array(*position_cols)), self.size
            )
        }
        if names:
            active_names = map(
                F.when, map(F.isnotnull, position_cols), map(dummy_name, self.columns)
            )
            outputs[names] = F.array_compact(F.array(*active_names))
        return df.withColumns(outputs).drop(*position_cols)

    def to_bundle(self) -> Bundle:
        """Convert the vocabulary to an artifact bundle for saving."""
        return Bundle(
            {"columns": self.columns, "size": self.size}, {"vocabulary": self.table}
        )

    @classmethod
    def from_bundle(cls, bundle: Bundle) -> SparseVocabulary:
        """Restore a vocabulary from a bundle created by :meth:`to_bundle`."""
        return cls(table=bundle.table("vocabulary"), **bundle.values)


def _with_position(df: DataFrame) -> DataFrame:
    """Add ``position``, each distinct row's zero-based rank, without a single-partition sort."""
    sorted_df = df.repartitionByRange(*df.columns).sortWithinPartitions(*df.columns)
    id_columns = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(id_columns))
    # This global window only processes one row per partition.
    n_preceding = F.sum("n_rows").over(Window.orderBy("part")) - F.col("n_rows")
    partition_stats = indexed_df.groupBy("part").agg(
        F.count("*").alias("n_rows"), F.min("place").alias("first")
    )
    offsets = Lookup(
        partition_stats.select("part", (n_preceding - F.col("first")).alias("shift")),
        ["part"],
    )
    return offsets.attach(indexed_df, spread_by="place").withColumn(
        "position", F.expr("place + shift")
    )


def _binary_sparse_vector(indices: Column, size: int) -> Column:
    """Build a sparse vector of ones in the JVM via ``from_json``, as Spark has no vector cast."""
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        F.array_repeat(F.lit(1.0), F.size(indices)).alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(fields.alias("vector"))), schema)["vector"]
