"""Concurrent training of several models in shared passes over one cached copy of the examples.

A fit scans the same rows a hundred times or more, computing a small matrix of sums each time.
The rows are therefore cached as arrays in an RDD, so a pass needs no query planning or decoding,
and one pass serves all running fits. Each fit adds only its scores to the cache.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field, replace
from functools import partial
from operator import itemgetter
from typing import Any, NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mealclock.models.bins import BinColumns
from mealclock.models.matrix import NoExamplesError
from mealclock.runtime import run_concurrently, iterations, pickle_module_by_value

pickle_module_by_value(__name__)

# Maximum number of partial sums merged by one reduce task.
_FAN_IN = 16
# Stop adding fits to a pass once it returns this many sums per block.
_MAX_SUMS = 2_000_000
# A pass with at most this many sums across all blocks collects them without a shuffle.
_MAX_UNSHUFFLED = 6_000_000
# Coalesce up to this many blocks per task, as long as that leaves this many tasks per core.
_MAX_BLOCKS_PER_TASK, _TASKS_PER_CORE = 8, 2
# Each concurrent group scans the blocks separately, which is only worthwhile with this many fits.
_FITS_PER_LANE = 3


class FitProgress(NamedTuple):
    """A fit's per-row scores for a block, and its validation errors since the previous update."""

    scores: np.ndarray
    errors: np.ndarray


@dataclass(frozen=True)
class Block:
    """A partition of examples: ``bins[feature][row]``, ``labels`` and row id hashes (``lots``).

    ``subsets[n]`` and ``validates`` are row masks. ``progress`` has an entry for each running fit.
    """

    bins: BinColumns | np.ndarray
    labels: np.ndarray
    lots: np.ndarray
    validates: np.ndarray
    subsets: np.ndarray
    progress: Mapping[str, FitProgress] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if isinstance(self.bins, np.ndarray):
            object.__setattr__(self, "bins", BinColumns.of(self.bins))

    def advanced(self, updates: Mapping[str, Callable[[Block], FitProgress]]) -> Block:
        """Return a copy with new progress for the fits in ``updates``, dropping all other fits."""
        return replace(
            self, progress={key: update(self) for key, update in updates.items()}
        )


BlockAggregator = Callable[[Block], np.ndarray]
# A generator that yields the aggregator for the next pass and receives its sum over all blocks.
FitSteps = Generator[BlockAggregator, np.ndarray, None]
# A block range as (start index, length), with each aggregator's partial sum over that range.
_Run = tuple[tuple[int, int], list[np.ndarray]]


class Fit(Protocol):
    """A model being trained in stages of a few passes, with scores updated between stages."""

    key: str
    n_sums: int
    is_finished: bool
    update: Callable[[Block], FitProgress]

    def prepare(self) -> FitSteps:
        """Compute the initial ``update``."""

    def next_stage(self) -> Sequence[FitSteps]:
        """Finish training, or compute the next ``update``."""


AnyFit = TypeVar("AnyFit", bound=Fit)


class SharedBlocks:
    """Cached examples on which any number of fits can be run. See :func:`shared_blocks`."""

    def __init__(
        self,
        spark: SparkSession,
        blocks: RDD[tuple[int, Block]],
        keep: Callable[[RDD], RDD],
    ) -> None:
        self._n_blocks = blocks.getNumPartitions()
        n_tasks = blocks.context.defaultParallelism
        n_tasks = max(
            _TASKS_PER_CORE * n_tasks, -(-self._n_blocks // _MAX_BLOCKS_PER_TASK)
        )
        n_padding = n_tasks * _MAX_BLOCKS_PER_TASK - self._n_blocks
        if 0 < n_padding < _MAX_BLOCKS_PER_TASK:
            # Pad with empty partitions so that each task's blocks reduce to a single partial sum.
            blocks = blocks.union(blocks.context.parallelize([], n_padding))
        if n_tasks < self._n_blocks:
            blocks = blocks.coalesce(n_tasks)
        self._spark = spark
        self._blocks = keep(blocks)
        self._keep = keep
        self._n_lanes = min(self._n_blocks, max(2, n_tasks // max(1, self._n_blocks)))

    def run(self, fits: Iterable[AnyFit], max_concurrent: int = 1) -> Iterator[AnyFit]:
        """Yield each fit as it finishes, consuming ``fits`` lazily as capacity becomes available.

        A fit's result does not depend on the other fits that it shares passes with.
        """
        pending, running = iter(fits), []
        while True:
            n_started = len(running)
            while (
                len(running) < max_concurrent
                and sum(fit.n_sums for fit in running) < _MAX_SUMS
            ):
                if (fit := next(pending, None)) is None:
                    break
                running.append(fit)
            if not running:
                return
            n_sums = sum(fit.n_sums for fit in running)
            self._side_by_side((fit.prepare() for fit in running[n_started:]), n_sums)
            update_block = partial(
                Block.advanced, updates={fit.key: fit.update for fit in running}
            )
            self._blocks = self._keep(self._blocks.mapValues(update_block))
            self._side_by_side(
                (steps for fit in running for steps in fit.next_stage()), n_sums
            )
            yield from (fit for fit in running if fit.is_finished)
            running = [fit for fit in running if not fit.is_finished]

    def _side_by_side(self, all_steps: Iterable[FitSteps], n_sums: int) -> None:
        """Run one shared pass to populate the cache, then the rest in a few concurrent groups.

        While one group collects its sums and chooses its splits, the others keep the cores busy.
        """
        n_fetched = max(_FAN_IN, _MAX_UNSHUFFLED // max(1, n_sums))

        def run_pass(
            requests: dict[FitSteps, BlockAggregator],
        ) -> Iterator[tuple[FitSteps, BlockAggregator]]:
            results = totals(
                self._blocks, list(requests.values()), self._n_blocks, n_fetched
            )
            for steps, sums in zip(requests, results, strict=True):
                with suppress(StopIteration):
                    yield steps, steps.send(sums)

        def run_to_completion(requests: dict[FitSteps, BlockAggregator]) -> None:
            while requests:
                requests = dict(run_pass(requests))

        if initial_requests := {steps: next(steps) for steps in all_steps}:
            pending = list(run_pass(initial_requests))
            n_groups = max(1, min(self._n_lanes, len(pending) // _FITS_PER_LANE))
            jobs = (
                partial(run_to_completion, dict(pending[i::n_groups]))
                for i in range(n_groups)
            )
            run_concurrently(self._spark, *jobs)


@contextmanager
def shared_blocks(
    binned: DataFrame, validation: Column, subsets: Sequence[Column]
) -> Iterator[SharedBlocks]:
    """Cache the hashed ``order_id``, ``label`` and ``bins``, with validation and subset masks."""
    masks = F.array(
        *(condition.eqNullSafe(True) for condition in (validation, *subsets))
    )
    rows = binned.select(
        "label", F.hash("order_id").alias("lot"), masks.alias("marks"), "bins"
    )
    with iterations(rows.sparkSession) as keep:
        yield SharedBlocks(rows.sparkSession, _build_indexed_blocks(rows), keep)


def totals(
    blocks: RDD[tuple[int, Block]],
    measures: Sequence[BlockAggregator],
    n_blocks: int,
    n_fetched: int,
) -> list[np.ndarray]:
    """Sum each aggregator over all blocks, with rounding that is independent of partitioning.

    Large numbers of blocks use a fixed pairwise tree reduction, where each pair is merged by the
    first task that has both halves, until at most ``n_fetched`` partial sums remain for the driver.
    """
    max_length = 2 ** ((n_blocks - 1) // _FAN_IN).bit_length()

    def merge_pairs(partials: Iterable[_Run]) -> list[_Run]:
        pending = {}
        for (start, length), sums in partials:
            while length < max_length:
                if (
                    sibling_sums := pending.pop((start ^ length, length), None)
                ) is not None:
                    sums = [a + b for a, b in zip(sums, sibling_sums, strict=True)]
                elif start ^ length < n_blocks:
                    break
                start, length = start & ~length, 2 * length
            pending[start, length] = sums
        return sorted(pending.items(), key=itemgetter(0))

    def get_partition(blocks_per_task: int, block_range: tuple[int, int]) -> int:
        return block_range[0] // blocks_per_task

    def aggregate_block(indexed_block: tuple[int, Block]) -> _Run:
        # Workers run garbage collection after every task. Traversing all imported modules takes
        # longer than a pass over a small block, so freeze the existing objects once.
        if not gc.get_freeze_count():
            gc.freeze()
        index, block = indexed_block
        return (index, 1), [aggregator(block) for aggregator in measures]

    partials, blocks_per_task = (
        blocks.map(aggregate_block).mapPartitions(merge_pairs),
        1,
    )
    while n_blocks > n_fetched * blocks_per_task:
        blocks_per_task *= _FAN_IN
        n_tasks = -(-n_blocks // blocks_per_task)
        partials = partials.partitionBy(
            n_tasks, partial(get_partition, blocks_per_task)
        ).mapPartitions(merge_pairs)
    if not (by_range := [sums for _, sums in merge_pairs(partials.collect())]):
        raise NoExamplesError
    return [sum(aggregator_sums) for aggregator_sums in zip(*by_range, strict=True)]


def _build_indexed_blocks(rows: DataFrame) -> RDD[tuple[int, Block]]:
    """Convert each partition of rows with ``label``, ``lot``, ``marks`` and ``bins`` to a block."""

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, hashes, masks, bins = batch.columns
            buffers = [
                np.asarray(column).tobytes()
                for column in (labels, hashes, masks.flatten())
            ]
            columns = [[column] for column in (*buffers, b"".join(np.asarray(bins)))]
            yield pa.record_batch(columns, batch.column_names)

    def build_block(index: int, chunks: Iterable[Row]) -> Iterator[tuple[int, Block]]:
        if columns := [b"".join(column) for column in zip(*chunks)]:
            labels, hashes, *flattened = map(
                np.frombuffer, columns, (float, np.uint32, bool, np.uint8)
            )
            masks, bins = (
                values.reshape(len(labels), -1).T.copy() for values in flattened
            )
            yield index, Block(bins, labels, hashes, masks[0], masks[1:])

    serialized = rows.mapInArrow(
        serialize_batches, ", ".join(f"{name} binary" for name in rows.columns)
    )
    return serialized.rdd.mapPartitionsWithIndex(build_block)
