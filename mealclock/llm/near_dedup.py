"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate identical shingle sets, keeping one representative document for each.
2. Index each set by its (coordinate, value) pairs. Prune sets with too few shared posting lists,
   as they cannot match. The rest keep a *prefix* of their shortest posting lists; any two matching
   sets must collide in several of these.
3. Partition sets that share most of their posting lists into *tiles* of bounded size. Each task
   compares a tile with the first tile of its neighbourhood, which connects a cluster of any size
   in linear time.
4. Skip posting lists whose sets are now all connected. Also compare tiles that still collide in
   enough of the remaining lists, so that no edge is missed. Signatures and parity sketches act as
   a prefilter, and texts are shuffled only for sets that may still match.

Document pairs are never enumerated; each task returns only a spanning forest of its edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealclock.llm.documents import (
    annotate,
    min_row_sort_key,
    filter_by_verdicts,
    row_key,
)
from mealclock.llm.minhash import MinHash, parity_sketch
from mealclock.llm.texts import Texts, sizes_to_bounds
from mealclock.operators.components import connected_components
from mealclock.operators.lookup import SAMPLED_ROWS_PER_TASK, Lookup
from mealclock.runtime import materialize, rows_per_task, store_columns

TILE_SETS = 256
# A set with more shingles than this counts as multiple sets when sizing tiles.
_SHINGLES_PER_PLACE = 2048
# Approximate number of tile pairs for which a single task replicates a tile.
_MEETINGS_PER_LANE = 8


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_sets: int = TILE_SETS
) -> DataFrame:
    """Cluster documents into connected components of ``minhash`` matches on their full text.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the id of the
    cluster's first row), ``kept`` (whether this is that row) and ``row_key``. ``tile_sets`` only
    affects how the work is partitioned.

    NULL texts and texts without words never match. The first row is the one with the smallest id,
    with NULLs last and ties broken by the lowest ``row_key``. Rows with the same id and text get
    the same result. Empty input gives empty output. Other columns of ``docs`` are not read.
    """
    keyed_docs = docs.select("doc_id", row_key().alias("row_key"), "text")
    signatures = _compute_signatures(keyed_docs, minhash)
    distinct_sets = materialize(
        signatures.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("number").alias("set_id"),
            min_row_sort_key().alias("first"),
            F.count("*").alias("n"),
        )
    )
    duplicate_sets = Lookup(
        distinct_sets.where("n > 1").select("fingerprint", "set_id"), ["fingerprint"]
    )
    representatives = (
        duplicate_sets.attach(
            signatures.where("n_shingles > 0"), "left", spread_by="number"
        )
        .where("set_id IS NULL OR set_id = number")
        .select(F.col("number").alias("set_id"), "row_key", "n_shingles", "signature")
    )
    components = _find_components(
        representatives, keyed_docs.drop("doc_id"), minhash, tile_sets
    )

    clustered = (
        components.attach(distinct_sets, "left", spread_by=None)
        .where("n > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    first_rows = Lookup(
        clustered.groupBy("component").agg(F.min("first").alias("first")), ["component"]
    )
    assignments = first_rows.attach(clustered.drop("first"), spread_by="set_id").select(
        "fingerprint", "first"
    )
    assigned_docs = Lookup(assignments, ["fingerprint"]).attach(
        signatures, "left", spread_by="number"
    )
    return assigned_docs.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "first IS NULL OR first.row_key = row_key AS kept",
        "row_key",
    )


def drop_near_copies(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` cluster, with all columns unchanged."""
    return filter_by_verdicts(docs, find_near_duplicates(docs, minhash))


def _compute_signatures(keyed_docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute and store each row's shingle count, ``fingerprint``, ``signature`` and unique id."""

    def compute_batch(texts: Texts) -> list:
        sets = minhash.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        values = minhash.signatures(
            [shingles for shingles in sets if len(shingles)]
        ).ravel()
        bounds = sizes_to_bounds(sizes.clip(max=1) * minhash.n_coordinates)
        fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return [sizes, fingerprints, pa.LargeListArray.from_arrays(bounds, values)]

    schema = "n_shingles long, fingerprint binary, signature array<long>"
    # Small batches keep the shingles in the CPU cache across all permutations.
    sketches = annotate(
        keyed_docs, compute_batch, schema, ["doc_id", "row_key"], max_bytes=2**19
    )
    return store_columns(
        sketches.withColumn("number", F.monotonically_increasing_id()), "sketches"
    )


def _find_components(
    sets: DataFrame, texts: DataFrame, minhash: MinHash, tile_sets: int
) -> Lookup:
    """Return the connected ``component`` of each ``set_id`` that has at least one match."""
    prefixes = _compute_prefixes(sets, minhash)
    candidate_ids = Lookup(prefixes.select("set_id"), ["set_id"], stored=True)
    candidates = materialize(
        candidate_ids.attach(sets, spread_by=None).join(prefixes, "set_id")
    )
    tiles = _assign_tiles(candidates, tile_sets)
    candidate_keys = Lookup(
        candidates.select("row_key", "set_id"), ["row_key"], stored=True
    )
    matched_texts = candidate_keys.attach_to_few(texts, spread_by=None)
    candidate_texts = matched_texts.drop("row_key").dropDuplicates(["set_id"])
    members = store_columns(
        candidate_texts.join(tiles, "set_id"), "near-copy-candidates"
    )

    def build_component_lookup(edges: DataFrame) -> Lookup:
        return Lookup(
            connected_components(edges).withColumnRenamed("node", "set_id"), ["set_id"]
        )

    local_pairs = members.selectExpr(
        "least(tile, first_tile) AS a", "greatest(tile, first_tile) AS b"
    )
    local_pairs = materialize(local_pairs.distinct())
    edges = _meet(
        members.withColumn("component", F.col("set_id")), local_pairs, minhash
    )
    local_components = build_component_lookup(edges)

    def with_component(df: DataFrame) -> DataFrame:
        joined = local_components.attach(df, "left", spread_by=None)
        return joined.withColumn("component", F.coalesce("component", "set_id"))

    candidate_pairs = _find_candidate_tile_pairs(
        with_component(members), minhash.prefix_matches
    )
    remaining_pairs = materialize(
        candidate_pairs.join(local_pairs, ["a", "b"], "left_anti")
    )
    if remaining_pairs.isEmpty():
        return local_components
    return build_component_lookup(
        edges.union(
            _compare_candidates(with_component(members), remaining_pairs, minhash)
        )
    )


def _compute_prefixes(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the candidate sets with their ``prefix`` and ``neighbourhood``.

    Singleton posting lists are excluded: they would sort first in every prefix but cannot produce
    a collision. A set's neighbourhood is the most common ``head`` among its posting lists.
    """
    n_skipped = minhash.min_matches - minhash.prefix_matches
    return materialize(
        _shared_postings(sets)
        # A set's postings are in different partitions, so map-side aggregation would not help.
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "key"))).alias("lists"),
            F.mode("head", deterministic=True).alias("neighbourhood"),
        )
        .where(F.size("lists") >= minhash.min_matches)
        .withColumn("prefix", F.expr(f"slice(lists.key, 1, size(lists) - {n_skipped})"))
        .drop("lists")
    )


def _shared_postings(sets: DataFrame) -> DataFrame:
    """Return ``(set_id, key)`` postings for shared keys, with each list's ``length`` and ``head``.

    Posting lists too large for one task are never shuffled to a single partition. Their length and
    head (minimum ``set_id``) are estimated from a sample. This is sufficient because prefix
    filtering only requires all sets to order the lists consistently.
    """
    aggregations = {"length": F.count("*"), "head": F.min("set_id")}

    def explode_postings(df: DataFrame) -> DataFrame:
        return df.select("set_id", F.explode("signature").alias("key"))

    sample_interval = max(1, rows_per_task(sets.sparkSession) // SAMPLED_ROWS_PER_TASK)
    hot_keys = Lookup(
        explode_postings(sets.where(F.xxhash64("set_id") % sample_interval == 0))
        .groupBy("key")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .where(F.col("length") >= SAMPLED_ROWS_PER_TASK)
        .withColumn("length", F.col("length") * sample_interval),
        ["key"],
    )
    key_window = Window.partitionBy("key")
    regular_postings = (
        hot_keys.attach(explode_postings(sets), "left_anti", spread_by="set_id")
        .withColumns(
            {name: expr.over(key_window) for name, expr in aggregations.items()}
        )
        .where("length > 1")
    )
    if not hot_keys.n_rows:
        return regular_postings
    return regular_postings.unionByName(
        hot_keys.attach(explode_postings(sets), spread_by="set_id")
    )


def _assign_tiles(candidates: DataFrame, tile_sets: int) -> DataFrame:
    """Assign each candidate a ``tile`` and add the ``first_tile`` of its neighbourhood."""
    total_weight = F.sum(
        F.greatest(F.col("n_shingles") / _SHINGLES_PER_PLACE, F.lit(1))
    )
    tile_counts = candidates.groupBy("neighbourhood").agg(
        F.ceil(total_weight / tile_sets).alias("n_tiles")
    )
    with_tile_counts = Lookup(tile_counts, ["neighbourhood"]).attach(
        candidates, spread_by="set_id"
    )
    return with_tile_counts.selectExpr(
        "set_id",
        "signature",
        "prefix",
        "xxhash64(neighbourhood, pmod(xxhash64(set_id), n_tiles)) AS tile",
        "xxhash64(neighbourhood, 0L) AS first_tile",
    )


def _find_candidate_tile_pairs(members: DataFrame, min_collisions: int) -> DataFrame:
    """Return tile pairs ``a < b`` that may contain matching sets from different components.

    In any posting list that two such sets share, at least one is outside the list's main component
    (flagged by ``has_stray``). Each pair must therefore include a flagged tile, and lists with a
    single component are skipped.
    """
    postings = materialize(
        members.select(F.explode("prefix").alias("key"), "tile", "component").distinct()
    )
    component_counts = postings.groupBy("key", "component").count()
    key_stats = component_counts.groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"),
        F.count("*").alias("n"),
    )
    tiles_by_key = Lookup(
        Lookup(key_stats.where("n > 1"), ["key"])
        .attach(postings, spread_by="tile")
        .groupBy("key", "tile")
        .agg(F.bool_or(F.col("component") != F.col("main")).alias("has_stray")),
        ["key"],
    )
    minority_tiles = tiles_by_key.table.where("has_stray").selectExpr(
        "key", "tile AS stray"
    )
    return (
        tiles_by_key.attach(minority_tiles, spread_by="stray")
        .where("stray < tile OR NOT has_stray")
        .groupBy(
            F.least("stray", "tile").alias("a"), F.greatest("stray", "tile").alias("b")
        )
        .count()
        .where(F.col("count") >= min_collisions)
        .drop("count")
    )


def _meet(members: DataFrame, tile_pairs: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare the members of each tile pair ``(a, b)`` in one task and return the match edges."""
    return _links(_gathered(members, tile_pairs), minhash)


def _compare_candidates(
    members: DataFrame, tile_pairs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Like :func:`_meet`, but shuffle each text only to the tile pairs where it may match."""

    def compute_sketches(texts: Texts) -> list:
        sets = minhash.shingle_sets(texts)
        return [
            [len(shingles) for shingles in sets],
            [parity_sketch(shingles) for shingles in sets],
        ]

    def prefilter(sets: pa.Table) -> pa.Table:
        return minhash.suspects(sets).select(["a", "b", "set_id"])

    passthrough_cols = ["set_id", "signature", "prefix", "tile", "component"]
    sketches = annotate(
        members, compute_sketches, "n_shingles long, parities binary", passthrough_cols
    )
    grouped = _gathered(sketches, tile_pairs).groupBy("a", "b")
    candidates = Lookup(
        grouped.applyInArrow(prefilter, "a long, b long, set_id long"), ["set_id"]
    )
    return _links(candidates.attach(members, spread_by=None), minhash)


def _gathered(members: DataFrame, tile_pairs: DataFrame) -> DataFrame:
    """Replicate each member once for every tile pair ``(a, b)`` that includes its tile.

    A neighbourhood's first tile is paired with all its other tiles, which skews the join. Such hot
    tiles are salted by ``lane``, with one copy per salt, so no single task does all the replication.
    """
    exploded_pairs = tile_pairs.selectExpr(
        "a",
        "b",
        "xxhash64(a, b) AS meeting",
        "explode(array_distinct(array(a, b))) AS tile",
    )
    salt_counts = exploded_pairs.groupBy("tile").agg(
        F.ceil(F.count("*") / _MEETINGS_PER_LANE).alias("n_lanes")
    )
    hot_tiles = Lookup(salt_counts.where("n_lanes > 1"), ["tile"])
    salted_pairs = hot_tiles.attach(
        exploded_pairs, "left", spread_by="meeting"
    ).selectExpr("a", "b", "tile", "pmod(meeting, coalesce(n_lanes, 1)) AS lane")
    replicated_members = hot_tiles.attach(members, "left", spread_by=None).selectExpr(
        *members.columns, "explode(sequence(0, coalesce(n_lanes, 1) - 1)) AS lane"
    )
    return replicated_members.join(salted_pairs, ["tile", "lane"])


def _links(pair_members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the match edges among the members of each tile pair ``(a, b)``."""
    grouped = pair_members.groupBy("a", "b")
    return materialize(
        grouped.applyInArrow(lambda sets: minhash.link(sets), "a long, b long")
    )
