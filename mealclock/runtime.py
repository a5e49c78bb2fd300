"""Cluster runtime helpers: shared storage, size limits and concurrent Spark jobs."""

from __future__ import annotations

import itertools
import math
import sys
import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"
BROADCAST_BYTES = "spark.mealclock.broadcastBytes"
FILTER_BYTES = "spark.mealclock.filterBytes"
ROWS_PER_TASK = "spark.mealclock.rowsPerTask"

# Thread-local Spark property that holds the current step's directory, if any.
_STEP_FOLDER = "mealclock.stepFolder"
_TEMPORARY_TABLES: ContextVar[list[DataFrame] | None] = ContextVar(
    "short_lived", default=None
)
_BROADCAST_SHARE: ContextVar[float] = ContextVar("broadcast_share", default=1.0)


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, which applies to a table's measured size."""
    limit = int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))
    return int(limit * _BROADCAST_SHARE.get())


@contextmanager
def sharing_broadcasts(n_tables: int) -> Iterator[None]:
    """Divide :func:`broadcast_bytes` by ``n_tables`` for joins planned in this context.

    The driver builds each broadcast as a hash table several times the size of the data, and keeps
    it until its plan is garbage collected. This adds up in a job with dozens of joins.
    """
    token = _BROADCAST_SHARE.set(1 / n_tables)
    try:
        yield
    finally:
        _BROADCAST_SHARE.reset(token)


def filter_bytes(spark: SparkSession) -> int:
    """Return the size limit in bytes for building and broadcasting a Bloom filter."""
    return int(spark.conf.get(FILTER_BYTES, str(32 * 1024 * 1024)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "200000"))


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results, accessible to all executors."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="mealclock-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    parent = spark.sparkContext.getLocalProperty(_STEP_FOLDER) or shared_folder(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` to the shared directory, so that it survives executor loss.

    Within :func:`short_lived_results` it is cached instead.
    """
    # Without fresh attribute ids, joining the result back to its source can be ambiguous.
    table = table.toDF(*table.columns)
    if (cached := _TEMPORARY_TABLES.get()) is not None:
        cached.append(table.persist())
        table.count()
        return table
    shared_folder(table.sparkSession)
    return table.checkpoint()


def materialize_with_metrics(
    table: DataFrame,
    *metrics: Column | str,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, tuple]:
    """Materialize ``table`` and return it with the values of ``metrics``.

    Metrics are aggregate columns or SQL expressions. The write tasks compute them, so they need
    no extra job or scan.
    """
    aggregates = {
        f"figure_{i}": (F.expr(metric) if isinstance(metric, str) else metric).alias(
            f"figure_{i}"
        )
        for i, metric in enumerate(metrics)
    }
    if store is materialize and (cached := _TEMPORARY_TABLES.get()) is not None:
        cached.append(table := table.toDF(*table.columns).persist())
        return table, tuple(table.agg(*aggregates.values()).first())
    observation = Observation()
    materialized_df = store(table.observe(observation, *aggregates.values()))
    return materialized_df, tuple(map(observation.get.get, aggregates))


def packed(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce a materialized DataFrame based on its row count and the available cores.

    The driver keeps metadata for every task, however few rows it processes.
    """
    spark = df.sparkSession
    n_partitions = math.ceil(n_rows / rows_per_task(spark))
    return df.coalesce(max(n_partitions, 2 * spark.sparkContext.defaultParallelism))


def materialize_compacted(table: DataFrame) -> DataFrame:
    """Materialize and coalesce a table that may have too many partitions for its row count."""
    materialized_df, (n_rows,) = materialize_with_metrics(table, "count(*)")
    return packed(materialized_df, n_rows)


@contextmanager
def short_lived_results() -> Iterator[None]:
    """Cache the DataFrames materialized in this context and unpersist them on exit.

    Intended for streaming micro-batches, which would otherwise accumulate checkpoints. Partitions
    lost with an executor are recomputed from the batch's files.
    """
    cached: list[DataFrame] = []
    token = _TEMPORARY_TABLES.set(cached)
    try:
        yield
    finally:
        _TEMPORARY_TABLES.reset(token)
        while cached:
            cached.pop().unpersist()


def store_columns(table: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``table`` as compressed Parquet, so that scans benefit from column pruning.

    Intended for wide or text-heavy tables. The files remain in the shared directory unless they
    were written by a step of :func:`run_in_steps`.

    Iterative joins also need this once per iteration. A checkpoint inherits its plan's size
    estimate, and a join multiplies the estimates of its inputs, so the estimate's digit count would
    grow exponentially until the driver runs out of memory. Files report their actual size.
    """
    path = scratch_folder(table.sparkSession, prefix)
    table.write.parquet(path, compression="zstd")
    return table.sparkSession.read.schema(table.schema).parquet(path)


def run_in_steps(
    df: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Apply named steps in sequence, materializing each result as the next step's input.

    Each step runs in a new directory that holds its input and scratch files. The directory is
    deleted once the step's result is written, so at most two results exist at a time and only the
    last remains. The source files of ``df`` and the files of a failed step are never deleted.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "step")
    for name, step in steps:
        next_folder = scratch_folder(spark, "step")
        with _use_step_folder(spark, folder):
            result = step(df)
        with _use_step_folder(spark, next_folder):
            df = store_columns(result, name)
        stale_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        folder = next_folder
        stale_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            stale_path, True
        )
    return df


@contextmanager
def _use_step_folder(spark: SparkSession, folder: str) -> Iterator[None]:
    """Use ``folder`` as the scratch root for this thread and its concurrent steps."""
    sc = spark.sparkContext
    previous_folder = sc.getLocalProperty(_STEP_FOLDER)
    sc.setLocalProperty(_STEP_FOLDER, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_STEP_FOLDER, previous_folder)


@contextmanager
def iterations(
    spark: SparkSession, checkpoint_every: int = 10
) -> Iterator[Callable[[RDD], RDD]]:
    """Yield a function that persists each iteration's state RDD for use in the next iteration.

    States are cached on the executors and unpersisted once superseded. Lost partitions are
    recomputed from the last checkpoint, which is at most ``checkpoint_every`` states old.
    """
    shared_folder(spark)
    cached: deque[RDD] = deque()
    counter = itertools.count(1)

    def persist_state(state: RDD) -> RDD:
        # Keep the previous state cached, as it is still needed to compute this one.
        while len(cached) > 1:
            cached.popleft().unpersist()
        # States are already pickled. Other storage levels would serialize and compress them again.
        cached.append(state.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if next(counter) % (checkpoint_every + 1) == 0:
            state.checkpoint()
        return state

    try:
        yield persist_state
    finally:
        while cached:
            cached.pop().unpersist()


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed into the expensive expressions in ``df``.

    Catalyst would inline those expressions into the filter, once per column reference. It cannot
    push the filter past a generator, and this one yields each row unchanged.
    """
    return df.selectExpr("inline(array(struct(*)))")


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary after ``df`` without a shuffle.

    Spark fuses a chain of wide joins into one method, and the JVM does not JIT-compile methods
    over 8,000 bytes. Codegen stages never span a coalesce, and this one preserves all partitions.
    """
    return df.coalesce(2**31 - 1)


def ensure_min_parallelism(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Repartition ``df`` by ``key`` if it has fewer partitions than there are cores.

    Intended for scans that feed expensive per-row work. Large inputs are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= n_cores else df.repartition(n_cores, key)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent steps concurrently, so that their Spark jobs use otherwise idle cores.

    The steps inherit the caller's job group and tags, and so are cancelled along with it.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    pool = ThreadPoolExecutor(max_workers or len(steps))
    try:
        wrapped_steps = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side values, such as fitted coefficients or scores."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def unique_column_name(table: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``table``."""
    existing_names = {column.lower() for column in table.columns}
    while name in existing_names:
        name += "_"
    return name


def collect_records(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a fixed-size summary as a list of dicts for a JSON report."""
    return [row.asDict(recursive=True) for row in summary_df.collect()]


# Classes are pickled with all their methods, including driver-only ones that use these helpers.
pickle_module_by_value(__name__)
