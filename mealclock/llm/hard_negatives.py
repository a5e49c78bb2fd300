"""Hard negative mining for contrastive training: rows of other labels that score near a positive.

Rows are partitioned into shards of bounded size and cogrouped with blocks of anchors. Each pair of
block and shard runs an exact, pruned top-k search (:mod:`mealclock.llm.length_buckets`), and the
results are merged into a global top-k. Each label spans as few shards as its row count allows, so
the search for positives scans only those shards. Neither side is collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealclock.llm.length_buckets import find_top_k_per_band, build_norm_buckets
from mealclock.operators.lookup import Lookup, salted_cogroup
from mealclock.runtime import materialize

_MATCH_COLUMNS = ("anchor_id", "band", "match_id", "score")

# Keeps every component within 32 bits, and every score within 64.
_MAX_SQUARED_NORM = 2.0**61
_MAX_INT = 2**31 - 1
# Small inputs get one shard per core, provided each shard has at least this many rows.
_MIN_SHARD_ROWS = 2048
# Each label is split into chunks of at most roughly this fraction of a shard.
_LABEL_CHUNK_FRACTION = 1 / 16
_ANCHORS_PER_BATCH = 256


@dataclass(frozen=True)
class HardNegativeMiner:
    """Mines hard negatives by inner product, with vectors quantised as ``floor(scale * x)``.

    An anchor's positives are the top ``n_positives`` other rows with its label. For each positive,
    the negatives are the top ``n_negatives`` rows of other labels that score between
    ``min_percent`` and ``max_percent`` of it. Higher-scoring rows are likely mislabelled positives.
    Each shard and each block of anchors holds about ``shard_values`` vector components.
    """

    n_positives: int = 5
    n_negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    shard_values: int = 2**21

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives) < 1:
            raise ValueError("At least one positive and one negative must be asked for")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("The percentages must ascend within 0 to 100")

    def mine(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        """Mine triplets for the anchors in a DataFrame of ``vec_id``, ``label`` and ``embedding``.

        Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
        ``positive_score`` and ``negative_score``. Ties are broken by the smaller id. A positive
        that scores below zero has no negatives.

        Rows with a NULL id, label or vector, or a NULL or non-finite component, are ignored.
        Short and empty vectors are zero-padded. Rows are deduplicated by id, keeping the smallest
        by label and vector. Empty input produces no triplets, and other columns are only used by
        ``is_anchor``. Raises ``ValueError`` if vector norms could cause scores to overflow 64 bits.
        """
        rows = materialize(self._quantised(embeddings, is_anchor))
        shards = _LabelShards(rows, self.shard_values)
        return self._triples(
            shards, self._with_positives(shards, rows.where("is_anchor"))
        )

    def _quantised(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        quantise_sql = (
            f"greatest(-{_MAX_INT}, least({_MAX_INT}, floor({self.scale} * double(x))))"
        )
        row = F.struct(
            "label",
            F.expr(f"transform(embedding, x -> int({quantise_sql}))").alias("vector"),
            is_anchor.alias("is_anchor"),
        )
        return (
            embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL")
            .where("forall(embedding, x -> abs(double(x)) < double('inf'))")
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(row).alias("row"))
            .select("vec_id", "row.*")
        )

    def _with_positives(self, shards: _LabelShards, anchors: DataFrame) -> DataFrame:
        """Add a ``positives`` array to each anchor, dropping anchors that have none."""
        full_range = {"lows": F.array(F.lit(-(2**62))), "highs": F.array(F.lit(2**62))}
        matches = shards.best(
            anchors.withColumns(full_range), self.n_positives, same_label=True
        )
        positive = F.expr("struct(match_id AS positive_id, score AS positive_score)")
        positives = matches.groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.sort_array(F.collect_list(positive)).alias("positives")
        )
        return materialize(anchors.join(positives, "vec_id"))

    def _triples(self, shards: _LabelShards, anchors: DataFrame) -> DataFrame:
        def score_bounds(percent: int, rounding: str) -> Column:
            bound_sql = f"CAST(own.positive_score AS decimal(19)) * {percent} / 100"
            return F.expr(
                f"transform(positives, own -> bigint({rounding}({bound_sql})))"
            )

        banded = anchors.withColumns(
            {
                "lows": score_bounds(self.min_percent, "ceil"),
                "highs": score_bounds(self.max_percent, "floor"),
            }
        )
        negatives = shards.best(banded, self.n_negatives, same_label=False)
        bands = anchors.selectExpr(
            "vec_id AS anchor_id", "posexplode(positives) AS (band, own)"
        )
        return negatives.join(bands, ["anchor_id", "band"]).selectExpr(
            "anchor_id",
            "own.positive_id",
            "rank",
            "match_id AS negative_id",
            "own.positive_score",
            "score AS negative_score",
        )


class _LabelShards:
    """Materialized rows sharded by label. Large labels are split across consecutive shards."""

    def __init__(self, rows: DataFrame, shard_values: int) -> None:
        n_rows, self._width, max_squared_norm = rows.selectExpr(
            "greatest(count(*), 1)",
            "greatest(max(size(vector)), 1)",
            "coalesce(max(aggregate(vector, 0D, (total, x) -> total + double(x) * x)), 0)",
        ).first()
        if max_squared_norm > _MAX_SQUARED_NORM:
            raise ValueError("Scores could outgrow 64 bits; choose a smaller scale")
        self._rows, self._block_rows = rows, max(1, shard_values // self._width)
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        self._count = max(
            math.ceil(n_rows / self._block_rows),
            min(n_cores, n_rows // _MIN_SHARD_ROWS),
        )
        n_chunks = F.ceil(F.count("*") / (_LABEL_CHUNK_FRACTION * n_rows / self._count))
        sizes = rows.groupBy("label").agg(
            F.least(n_chunks, F.lit(self._count)).alias("n_pieces")
        )
        self._labels = Lookup(sizes, ["label"])

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows per anchor and score band, from its own or all other labels."""
        width = self._width
        label_predicate = np.equal if same_label else np.not_equal
        n_probes = "n_pieces" if same_label else f"{self._count}L"

        def search_block(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(
                block, shard.sort_by("vec_id"), width, k, label_predicate
            )

        matches = salted_cogroup(
            self._dealt(
                anchors, f"explode(sequence(0, {n_probes} - 1))", "lows", "highs"
            ),
            self._dealt(self._rows, "pmod(xxhash64(vec_id), n_pieces)"),
            ["shard"],
            search_block,
            ", ".join(f"{name} long" for name in _MATCH_COLUMNS),
            shift_size=self._block_rows,
            spread_by="vec_id",
        )
        window = Window.partitionBy("anchor_id", "band").orderBy(
            F.desc("score"), "match_id"
        )
        return matches.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= k
        )

    def _dealt(self, rows: DataFrame, chunk_sql: str, *extra_cols: str) -> DataFrame:
        chunked = self._labels.attach(rows, spread_by="vec_id").withColumn(
            "piece", F.expr(chunk_sql)
        )
        shard_sql = f"pmod(hash(label) + piece, {self._count}) AS shard"
        return chunked.selectExpr(shard_sql, "vec_id", "label", "vector", *extra_cols)


def _search_shard(
    anchors: pa.Table, shard: pa.Table, width: int, k: int, label_predicate: Callable
) -> pa.Table:
    """Find the top matches for a block of anchors. The shard must be sorted by id."""
    buckets = list(build_norm_buckets(_to_padded_matrix(shard["vector"], width)))
    n_bands = pc.max(pc.list_value_length(anchors["lows"])).as_py()
    label_set = shard["label"].unique()
    ids = shard["vec_id"].to_numpy()
    labels = pc.index_in(shard["label"], label_set).to_numpy()

    def search_batch(batch: pa.Table) -> list[np.ndarray]:
        anchor_ids = batch["vec_id"].to_numpy()
        anchor_labels = pc.index_in(batch["label"], label_set).fill_null(-1).to_numpy()

        def is_eligible(anchor: np.ndarray, row: np.ndarray) -> np.ndarray:
            is_not_self = anchor_ids[anchor, None] != ids[row]
            return (
                label_predicate(anchor_labels[anchor, None], labels[row]) & is_not_self
            )

        # Pad anchors that have fewer bands with empty ranges (low > high).
        lows = _to_padded_matrix(batch["lows"], n_bands, fill=1)
        highs = _to_padded_matrix(batch["highs"], n_bands)
        queries = _to_padded_matrix(batch["vector"], width)
        anchor, band, row, score = find_top_k_per_band(
            buckets, queries, lows, highs, k, is_eligible
        )
        return [anchor_ids[anchor], band, ids[row], score]

    starts = range(0, anchors.num_rows, _ANCHORS_PER_BATCH)
    matches = (
        search_batch(anchors.slice(start, _ANCHORS_PER_BATCH)) for start in starts
    )
    return pa.table(
        list(np.hstack([np.zeros((4, 0), np.int64), *matches])), names=_MATCH_COLUMNS
    )


def _to_padded_matrix(lists: pa.ChunkedArray, width: int, fill: int = 0) -> np.ndarray:
    """Convert integer lists to matrix rows, right-padded to ``width`` with ``fill``."""
    matrix = np.full((len(lists), width), fill, np.int64)
    lengths = pc.list_value_length(lists).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(lists).to_numpy()
    return matrix
