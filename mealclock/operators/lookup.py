"""Skew-aware joins against lookup tables of any size.

Spark's AQE skew handling does not split a join whose other side is an aggregate on the join key,
or whose result is grouped by that key again. That applies to nearly every join in this project,
so they all go through :class:`Lookup`.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from mealclock.operators.bloom import BloomFilter
from mealclock.runtime import (
    broadcast_bytes,
    materialize,
    materialize_with_metrics,
    packed,
    rows_per_task,
    create_small_dataframe,
    unique_column_name,
)

# Any key outside the 10,000 most frequent accounts for less than 1 / 10,000 of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000
# Expected number of rows in the hot-key sample for a key with one task's worth of rows.
SAMPLED_ROWS_PER_TASK = 100

_WORD_BYTES = 8


class Lookup:
    """A materialized lookup table with one or a few rows per key and a known size.

    Size metrics are collected while the table is written. Pass ``stored=True`` if ``table`` is
    already cheap to scan, so that it is measured without being materialized again.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], *, stored: bool = False
    ) -> None:
        metric_exprs = ("count(*)", f"coalesce(sum({_size_sql(table.schema, '')}), 0)")
        if stored:
            metrics = table.selectExpr(*metric_exprs).first()
        else:
            table, metrics = materialize_with_metrics(table, *metric_exprs)
        self.table, self.keys, (self.n_rows, self.n_bytes) = table, list(keys), metrics
        self._is_hashed = False

    def part(self, rows: DataFrame, keys: Sequence[str]) -> Lookup:
        """Return a lookup over a subset of rows and columns, reusing the full table's size."""
        subset = copy.copy(self)
        subset.table, subset.keys = rows, list(keys)
        return subset

    def hashed(self) -> Lookup:
        """Return a lookup that prefers a shuffle hash join to a sort-merge join.

        Use this when sorting the input costs more than hashing the table. A hash table cannot
        spill, so the hint applies only if the table's size per shuffle partition is within the
        broadcast threshold.
        """
        spark = self.table.sparkSession
        max_bytes = broadcast_bytes(spark) * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        if self.is_small or self.n_bytes > max_bytes:
            return self
        hashed = copy.copy(self)
        hashed._is_hashed = True
        return hashed

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= broadcast_bytes(self.table.sparkSession)

    def attach(
        self,
        rows: DataFrame,
        how: str = "inner",
        *,
        spread_by: str | None = "order_id",
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join the table onto ``rows``; ``how`` is inner, left, left_semi or left_anti.

        A small table is broadcast. A large one uses a shuffle join in which hot keys (including
        NULL) are salted with a hash of the ``spread_by`` column. Pass ``spread_by=None`` to skip
        salting when ``rows`` cannot be skewed. Hot keys are detected by sampling ``rows``, unless
        ``counts`` provides a row ``count`` per key.
        """
        if self.is_small:
            return rows.join(
                F.broadcast(packed(self.table, self.n_rows)), self.keys, how
            )
        if spread_by is None:
            return rows.join(self._hinted(self.table), self.keys, how)

        key_hash, n_salts, salt = (
            unique_column_name(rows, n) for n in ("_key_hash", "_n_salts", "_salt")
        )
        hot_keys = F.broadcast(
            _find_hot_keys(rows, self.keys, counts).toDF(key_hash, n_salts)
        )
        n_buckets = F.coalesce(n_salts, F.lit(1))

        def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
            keyed_df = df.withColumn(key_hash, F.xxhash64(*self.keys))
            keyed_df = keyed_df.join(hot_keys, key_hash, "left")
            return keyed_df.withColumn(salt, salt_expr).drop(key_hash, n_salts)

        salted_df = add_salt(rows, F.pmod(F.hash(spread_by), n_buckets))
        replicated_df = add_salt(
            self.table, F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
        return salted_df.join(
            self._hinted(replicated_df), [*self.keys, salt], how
        ).drop(salt)

    def attach_to_few(
        self, rows: DataFrame, how: str = "inner", *, spread_by: str | None = "order_id"
    ) -> DataFrame:
        """Like :meth:`attach`, but for wide rows, such as text, with a low match rate.

        If the table is too large to broadcast, a Bloom filter of its keys prunes ``rows`` before
        the shuffle. A left or anti join then scans ``rows`` twice, so it must be deterministic.
        If there are too many keys for a Bloom filter, all rows are shuffled.
        """
        if self.is_small or not (bloom := self._filter_for(rows)):
            return self.attach(rows, how, spread_by=spread_by)
        candidates, unmatched = bloom.split(rows)
        joined = self.attach(candidates, how, spread_by=spread_by)
        if how in ("inner", "left_semi"):
            return joined
        return joined.unionByName(unmatched, allowMissingColumns=True)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches, without a shuffle."""
        if self.is_small:
            return self.attach(rows, "left_semi"), self.attach(rows, "left_anti")
        bloom = self._filter_for(rows)
        return bloom.split(rows) if bloom else (rows, rows.limit(0))

    def _hinted(self, df: DataFrame) -> DataFrame:
        return df.hint("shuffle_hash") if self._is_hashed else df

    def _filter_for(self, rows: DataFrame) -> BloomFilter | None:
        key_types_match = (
            rows.select(self.keys).dtypes == self.table.select(self.keys).dtypes
        )
        return (
            BloomFilter.of(self.table, self.keys, self.n_rows)
            if key_types_match
            else None
        )


def fill_missing_keys(
    summary: DataFrame, entries: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Left-join ``summary`` onto a fixed list of ``entries``, returning one row per entry.

    Missing bigint metrics are filled with 0; others stay NULL. ``summary`` must be grouped by the
    entries' keys and contain no other keys, which bounds the size of its broadcast.
    """
    entries_df = create_small_dataframe(summary.sparkSession, entries, schema)
    keys = [name for name in entries_df.columns if name in summary.columns]
    count_cols = [name for name, dtype in summary.dtypes if dtype == "bigint"]
    return entries_df.join(F.broadcast(summary), keys, "left").fillna(0, count_cols)


def salted_cogroup(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    *,
    shift_size: int,
    spread_by: str = "order_id",
) -> DataFrame:
    """Cogroup two DataFrames on salted ``keys`` and apply ``func(left, right)`` to each group.

    A key may have any number of left rows, but its right rows must fit in one task. The left rows
    are salted into buckets of about ``shift_size`` rows, and the right rows are replicated to each
    bucket. ``left_df`` is scanned twice.
    """
    n_salts = F.ceil(F.count("*") / shift_size).cast("int").alias("_n_shifts")
    salt_counts = Lookup(left_df.groupBy(*keys).agg(n_salts), keys)

    def group_by_salted_key(
        df: DataFrame, salt_sql: str, salt_by: str | None
    ) -> GroupedData:
        # Alias every column to avoid ambiguous references when both sides derive from one table.
        columns = (f"`{name}` AS `{name}`" for name in df.columns)
        salted_df = salt_counts.attach(df, spread_by=salt_by).selectExpr(
            *columns, f"{salt_sql} AS _shift"
        )
        return salted_df.groupBy(*keys, "_shift")

    left_groups = group_by_salted_key(
        left_df, f"pmod(hash({spread_by}), _n_shifts)", spread_by
    )
    right_groups = group_by_salted_key(
        right_df, "explode(sequence(0, _n_shifts - 1))", None
    )
    return left_groups.cogroup(right_groups).applyInArrow(func, schema)


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], counts: DataFrame | None
) -> DataFrame:
    """Return the hash and salt count of each key that exceeds the per-task row limit.

    Sampling only affects how work is distributed, never the result of the join.
    """
    max_rows = rows_per_task(rows.sparkSession)
    if counts is None:
        fraction = min(1.0, SAMPLED_ROWS_PER_TASK / max_rows)
        counts = rows.select(*keys, F.lit(1 / fraction).alias("count")).sample(
            fraction, seed=0
        )
    n_salts = F.least(F.ceil(F.sum("count") / max_rows), F.lit(MAX_SALTS)).cast("int")
    return materialize(
        counts.groupBy(F.xxhash64(*keys).alias("_key_hash"))
        .agg(n_salts.alias("_n_salts"))
        .where("_n_salts > 1")
        .orderBy(F.desc("_n_salts"))
        .limit(MAX_HOT_KEYS)
    )


def _size_sql(data_type: DataType, expr: str) -> str:
    """Build SQL that estimates the in-memory bytes of ``expr``, or of the whole row if empty."""
    if isinstance(data_type, StructType):
        prefix = f"{expr}." if expr else ""
        field_sizes = (
            _size_sql(field.dataType, f"{prefix}`{field.name}`") for field in data_type
        )
        return " + ".join([str(2 * _WORD_BYTES), *field_sizes])
    if isinstance(data_type, ArrayType):
        element_size = _size_sql(data_type.elementType, "item")
        total_size = f"aggregate({expr}, 0, (total, item) -> total + {element_size})"
        return f"{2 * _WORD_BYTES} + coalesce({total_size}, 0)"
    if isinstance(data_type, StringType | BinaryType):
        return f"{2 * _WORD_BYTES} + coalesce(octet_length({expr}), 0)"
    return str(_WORD_BYTES)
