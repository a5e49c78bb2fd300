"""Split the skewed posting lists that templated lines produce in a segment join.

Templated lines share most of their equal-length segments. However, at least one of any
``max_edits + 1`` segments is unedited, regardless of the boundaries. Each skewed group of lines
(the ``crowd`` column) is therefore re-segmented so that every segment covers an equal share of the
variation between its lines. If a list is still oversized, its lines share one more segment and the
next iteration partitions the remainder. Similar pairs are never separated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealclock.operators.lookup import Lookup
from mealclock.runtime import materialize_compacted, store_columns

# Number of candidate pairs that a posting list generates.
_N_PAIRS_SQL = "double(count_if(indexed)) * (count(*) - 1) AS n_pairs"
# Weight of a position where all lines agree, so that lines with no variation are split evenly.
_MIN_WEIGHT = 1e-6


def split_skewed_postings(
    postings: DataFrame, texts: DataFrame, max_edits: int, skew_threshold: int
) -> DataFrame:
    """Rekey skewed postings (``key``, ``line_id``, ``indexed``), preserving all similar pairs.

    ``texts`` maps each ``line_id`` to its ``line``. Lists with more than ``skew_threshold`` lines
    are split as long as that halves their pair count, which bounds the number of iterations. Lines
    with too little variation stay in the same list.
    """
    results = []
    while (skewed_groups := _find_skewed_groups(postings, skew_threshold)).n_rows:
        results.append(skewed_groups.attach(postings, "left_anti", spread_by="line_id"))
        members = materialize_compacted(
            skewed_groups.attach(postings, spread_by="line_id")
            .groupBy("crowd", "line_id")
            .agg(F.bool_or("indexed").alias("indexed"))
            .join(texts, "line_id")
            .withColumn("length", F.length("line"))
        )
        refined = materialize_compacted(_build_segment_postings(members, max_edits))
        groups_to_split = _select_groups_to_split(members, refined)
        unsplit = groups_to_split.attach(members, "left_anti", spread_by="line_id")
        results.append(unsplit.selectExpr("crowd AS key", "line_id", "indexed"))
        if not groups_to_split.n_rows:
            break
        postings = groups_to_split.attach(
            refined, "left_semi", spread_by="line_id"
        ).drop("crowd")
        pair_counts = postings.groupBy("key").agg(F.expr(_N_PAIRS_SQL))
        shared_keys = Lookup(pair_counts.where("n_pairs > 0").select("key"), ["key"])
        postings = store_columns(
            shared_keys.attach(postings, "left_semi", spread_by="line_id"), "crowd"
        )
    else:
        results.append(postings)
    if len(results) == 1:
        return postings
    return materialize_compacted(reduce(DataFrame.unionByName, results))


def _find_skewed_groups(postings: DataFrame, skew_threshold: int) -> Lookup:
    """Map each skewed ``key`` to a group ID (``crowd``). Identical posting lists share a group."""
    group_id = F.xxhash64(
        F.sum(F.xxhash64("line_id", "indexed").cast("decimal(20, 0)"))
    )
    key_stats = postings.groupBy("key").agg(
        group_id.alias("crowd"), F.count("*").alias("n_lines")
    )
    return Lookup(
        key_stats.where(F.col("n_lines") > skew_threshold).drop("n_lines"), ["key"]
    )


def _compute_segment_bounds(members: DataFrame, n_segments: int) -> DataFrame:
    """Compute the segment boundaries (``cuts``) of indexed lines per ``crowd`` and ``length``.

    Each position is weighted by the collision entropy of its characters, which measures how well it
    distinguishes two lines.
    """
    weight = F.log(F.pow(F.sum("count"), 2) / F.sum(F.pow("count", 2))) + _MIN_WEIGHT
    line_window = Window.partitionBy("crowd", "length")
    midpoint = F.sum("weight").over(line_window.orderBy("place")) - F.col("weight") / 2
    inner_bounds = (
        F.count_if(F.col("share") < n / n_segments).cast("int")
        for n in range(1, n_segments)
    )
    return (
        members.where("indexed")
        .select(
            "crowd",
            "length",
            F.posexplode(F.split("line", "")).alias("place", "letter"),
        )
        .groupBy("crowd", "length", "place", "letter")
        .count()
        .groupBy("crowd", "length", "place")
        .agg(weight.alias("weight"))
        .withColumn("share", midpoint / F.sum("weight").over(line_window))
        .groupBy("crowd", "length")
        .agg(F.array(F.lit(0), *inner_bounds, F.max("length")).alias("cuts"))
    )


def _build_segment_postings(members: DataFrame, k: int) -> DataFrame:
    """Build postings for each line's new segments and its probes for lines up to ``k`` shorter.

    Some segment ``i`` is unedited, with at most ``i`` edits before it and ``k - i`` after it. This
    bounds its ``shift`` from both ends of a line that is ``excess`` characters longer.
    """
    probes = members.selectExpr("*", f"explode(sequence(0, {k})) AS excess")
    probes = probes.withColumn("length", F.col("length") - F.col("excess"))
    shifts_sql = (
        f"sequence(greatest(-i, excess - ({k} - i)), least(i, excess + ({k} - i)))"
    )
    segment_sql = "substring(line, cuts[i] + shift + 1, cuts[i + 1] - cuts[i])"
    return (
        Lookup(_compute_segment_bounds(members, k + 1), ["crowd", "length"])
        .attach(probes, spread_by="line_id")
        .selectExpr("*", f"explode(sequence(0, {k})) AS i")
        .selectExpr("*", f"explode({shifts_sql}) AS shift")
        .selectExpr(
            "crowd",
            f"xxhash64(crowd, length, i, {segment_sql}) AS key",
            "line_id",
            "indexed AND excess = 0 AND shift = 0 AS indexed",
        )
    )


def _select_groups_to_split(members: DataFrame, refined: DataFrame) -> Lookup:
    """Select groups whose ``refined`` postings plus pairs total under half their current pairs."""
    before = members.groupBy("crowd").agg(F.expr(_N_PAIRS_SQL))
    after = refined.groupBy("crowd", "key").agg(
        F.expr(_N_PAIRS_SQL), F.count("*").alias("n_lines")
    )
    gains = before.selectExpr("crowd", "n_pairs / 2 AS gain")
    gains = gains.union(after.selectExpr("crowd", "-(n_pairs + n_lines)"))
    net_gains = gains.groupBy("crowd").agg(F.sum("gain").alias("gain"))
    return Lookup(net_gains.where("gain > 0").select("crowd"), ["crowd"])
