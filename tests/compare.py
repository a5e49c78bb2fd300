"""Test helpers for running queries and comparing them against reference implementations."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mealclock.queries.catalog import Query

TABLES = ("deliveries", "export_lines", "new_orders", "order_feed", "prediction_log")


@contextmanager
def running(
    spark: SparkSession, data_dir: str, queries: Iterable[Query]
) -> Iterator[dict[Query, Future[pa.Table]]]:
    """Run queries concurrently, since a single query on small tables leaves most cores idle."""
    pool = ThreadPoolExecutor(5)
    try:
        yield {
            query: pool.submit(lambda query=query: query(spark, data_dir).toArrow())
            for query in queries
        }
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of Spark jobs started in the block so far."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def count_jobs() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield count_jobs
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{field.name}: {actual_col.type} is not {expected_col.type}"
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} differs in its NULLs"
            rtol = 2e-7 if field.type == pa.float32() else 1e-9
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=rtol, atol=1e-9, err_msg=field.name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], field.name


def rmse(actual: np.ndarray, predicted: np.ndarray | float) -> float:
    """Return the root mean squared error."""
    return np.sqrt(((actual - predicted) ** 2).mean())


def brute_force_dbscan(
    points: np.ndarray, radius: float, min_points: int
) -> list[tuple[int, str]]:
    """Return each point's DBSCAN ``(cluster, role)``, computed from all pairwise distances.

    Each cluster is labelled with the index of its first core point.
    """
    adjacency = np.array(
        [((points - point) ** 2).sum(axis=1) <= radius**2 for point in points]
    )
    core_mask = adjacency.sum(axis=1) >= min_points
    unassigned = len(points)
    labels = np.where(core_mask, np.arange(len(points)), unassigned)
    while not np.array_equal(
        labels,
        new_labels := np.where(adjacency & core_mask, labels, unassigned).min(axis=1),
    ):
        labels = new_labels
    return [
        (
            (-1, "noise")
            if label == unassigned
            else (label, "core" if is_core else "border")
        )
        for label, is_core in zip(labels.tolist(), core_mask, strict=True)
    ]
