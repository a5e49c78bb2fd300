"""Shared helpers for operators on document DataFrames."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mealclock.llm.texts import Texts, sizes_to_bounds
from mealclock.operators.lookup import Lookup
from mealclock.runtime import unique_column_name

# Bytes of text a task processes at a time, to bound memory use and improve CPU cache locality.
SLICE_BYTES = 2 * 1024 * 1024

ID_ONLY = ("doc_id",)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int = 10_000,
    source: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield size-limited slices. A row whose ``source`` exceeds ``max_bytes`` gets its own slice."""
    for batch in batches:
        offsets = sizes_to_bounds(
            pc.binary_length(batch[source]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            n_within_limit = (
                offsets.searchsorted(offsets[start] + max_bytes, "right") - 1 - start
            )
            n_rows = int(np.clip(n_within_limit, 1, max_rows))
            yield batch.slice(start, n_rows)
            start += n_rows


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string such as ``"n long"`` to an Arrow schema. Driver only."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def annotate(
    docs: DataFrame,
    annotator: Callable[..., Sequence[Any]],
    output_ddl: str,
    keep: Sequence[str] = ID_ONLY,
    *,
    source: str = "text",
    inputs: Sequence[str] = (),
    **limits: int,
) -> DataFrame:
    """Return the ``keep`` columns, followed by the ``output_ddl`` fields computed by ``annotator``.

    ``annotator`` receives the ``source`` column as :class:`Texts`, then the ``inputs`` columns,
    and returns one array per field. Each task has its own copy of it. Output columns replace
    ``keep`` columns of the same name. No shuffle is needed. ``limits`` are passed to
    :func:`slice_batches`.
    """
    added_schema = arrow_schema(output_ddl)
    keep_cols = [name for name in keep if name.lower() not in added_schema.names]
    # Use positional aliases because mapInArrow fails on column names containing dots.
    aliases = {
        name: f"_{n}"
        for n, name in enumerate(dict.fromkeys([*keep_cols, source, *inputs]))
    }
    keep_aliases = [aliases[name] for name in keep_cols]

    def annotate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, source=aliases[source], **limits):
            values = annotator(
                Texts.of(batch[aliases[source]]), *(batch[aliases[n]] for n in inputs)
            )
            columns = [
                *batch.select(keep_aliases).columns,
                *pa.record_batch(values, added_schema).columns,
            ]
            yield pa.record_batch(columns, names=[*keep_aliases, *added_schema.names])

    input_df = docs.select(
        *(named(name).alias(alias) for name, alias in aliases.items())
    )
    schema = StructType(
        [
            *(input_df.schema[name] for name in keep_aliases),
            *StructType.fromDDL(output_ddl),
        ]
    )
    return input_df.mapInArrow(annotate_batches, schema).toDF(
        *keep_cols, *added_schema.names
    )


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a shared path to a file system that tasks can use and the path within it."""
    return fs.FileSystem.from_uri(
        path if urlparse(path).scheme else os.path.abspath(path)
    )


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_key() -> Column:
    """Return a 16-byte hash of ``doc_id`` and ``text``, treating NULLs as empty strings."""
    parts = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("doc_id", "text")
    )
    return F.unhex(F.substring(F.sha2(F.concat_ws(":", *parts), 256), 1, 32))


def row_sort_key(*tie_breakers: str) -> Column:
    """Build a struct that sorts by ``doc_id`` (NULLs last), ``row_key``, then ``tie_breakers``."""
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", "row_key", *tie_breakers
    )


def min_row_sort_key() -> Column:
    """Return an aggregate expression for the minimum :func:`row_sort_key`."""
    return F.min(row_sort_key())


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` rejected by ``verdicts`` (``row_key``, ``kept``).

    Accepted rows are deduplicated by id and text. Only duplicate and rejected keys are joined,
    which avoids shuffling the texts of all other rows.
    """
    key_col = unique_column_name(docs, "row_key")
    rejected_or_duplicate_keys = Lookup(
        verdicts.groupBy(F.col("row_key").alias(key_col))
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .where("NOT kept OR n_rows > 1")
        .drop("n_rows"),
        [key_col],
    )
    keyed_df = docs.withColumn(key_col, row_key())
    retained_df = rejected_or_duplicate_keys.attach_to_few(
        keyed_df, "left_anti", spread_by=None
    )
    duplicate_keys = Lookup(
        rejected_or_duplicate_keys.table.where("kept"), [key_col], stored=True
    )
    if duplicate_keys.n_rows:
        row = F.struct(*map(named, keyed_df.columns))
        duplicates_df = duplicate_keys.attach_to_few(
            keyed_df, "left_semi", spread_by=None
        )
        deduped_df = duplicates_df.groupBy(key_col).agg(
            F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")
        )
        retained_df = retained_df.unionByName(deduped_df.select("row.*"))
    return retained_df.select(*map(named, docs.columns))
