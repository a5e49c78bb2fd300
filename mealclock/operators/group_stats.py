"""Z-scores, outlier trimming and exact summary statistics for groups of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealclock.functions.aggregates import mean, sample_stddev
from mealclock.operators.lookup import Lookup
from mealclock.runtime import materialize, rows_per_task

STATISTICS = ("min", "max", "median", "mean", "std")

MAX_Z_SCORE = 3.0
# Keep values exactly on the threshold, regardless of floating-point summation order.
_Z_SCORE_TOLERANCE = 1e-12

# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000

_MEDIAN_SEARCH_BINS = 4096


def with_z_scores(
    df: DataFrame, keys: Sequence[str], value_col: str, max_z_score: float = MAX_Z_SCORE
) -> DataFrame:
    """Add ``group_mean``, ``group_std`` (sample stddev), ``z_score`` and the ``kept`` flag.

    Single-row and constant groups have NULL z-scores, and ``kept`` is false for all their rows.
    """
    moments = df.groupBy(*keys).agg(
        mean(value_col).alias("group_mean"), sample_stddev(value_col).alias("group_std")
    )
    scored_df = (
        Lookup(moments, keys).attach(df).withColumn("z_score", _z_score(value_col))
    )
    return scored_df.withColumn("kept", _is_within(F.col("z_score"), max_z_score))


def trim_outliers(
    df: DataFrame, keys: Sequence[str], value_col: str, max_z_score: float = MAX_Z_SCORE
) -> DataFrame:
    """Keep rows within ``max_z_score`` standard deviations of their group mean (non-iterative)."""
    return (
        with_z_scores(df, keys, value_col, max_z_score)
        .where("kept")
        .select(*df.columns)
    )


def approximate_median(value_col: str) -> Column:
    """Estimate the median with a fixed-size sketch. The result is one of the group's values."""
    return F.percentile_approx(value_col, 0.5, MEDIAN_ACCURACY)


@dataclass(frozen=True)
class GroupedValues:
    """Grouped values split by group size, because an exact median needs every value in a group.

    ``small`` holds the groups that fit in one task, repartitioned once so that trimming and
    summarising need no further shuffle. ``large`` holds any oversized groups as a ``count`` per
    distinct value. These are only aggregated and joined, never collected into a single task.
    """

    keys: tuple[str, ...]
    small: DataFrame
    large: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        value_col: str,
        subkeys: Sequence[str] = (),
        counts: DataFrame | None = None,
        n_rows: float = math.inf,
    ) -> GroupedValues:
        """Group ``value_col`` by ``keys``, which must be non-null.

        ``subkeys`` allow finer-grained summaries. To skip counting, pass ``counts``: a table whose
        ``count`` sums to at least the row count of each key. If the total row count ``n_rows``
        fits in one task, every group is treated as small.
        """
        columns = [*keys, *subkeys, F.col(value_col).alias("value")]
        if n_rows <= rows_per_task(df.sparkSession):
            return cls(tuple(keys), df.select(columns).repartition(*keys), None)
        counts = df.withColumn("count", F.lit(1)) if counts is None else counts
        group_sizes = counts.groupBy(*keys).agg(F.sum("count").alias("count")).dropna()
        hot_keys = Lookup(
            group_sizes.where(F.col("count") > rows_per_task(df.sparkSession)), keys
        )
        large = None
        if hot_keys.n_rows:
            large = materialize(
                hot_keys.attach(df, "left_semi").groupBy(columns).count()
            )
            df = hot_keys.attach(df, "left_anti")
        return cls(tuple(keys), df.select(columns).repartition(*keys), large)

    def trimmed(self, max_z_score: float = MAX_Z_SCORE) -> GroupedValues:
        """Return a copy with outliers removed, using the same rule as :func:`trim_outliers`."""
        is_inlier = _is_within(_z_score("value"), max_z_score)
        window = Window.partitionBy(*self.keys)
        has_variance = F.min("value").over(window) < F.max("value").over(window)
        moments = {
            "group_mean": F.avg("value").over(window),
            "group_std": F.when(has_variance, F.stddev_samp("value").over(window)),
        }
        small = self.small.withColumns(moments).where(is_inlier)
        large = self.large
        if large is not None:
            group_means = large.groupBy(*self.keys).agg(
                F.expr("sum(count * value) / sum(count) AS centre")
            )
            summary = _summarise_counts(large, Lookup(group_means, self.keys))
            group_stats = summary.selectExpr(
                *self.keys, "mean AS group_mean", "std AS group_std"
            )
            large = (
                Lookup(group_stats, self.keys)
                .attach(large, spread_by="value")
                .where(is_inlier)
            )
        return replace(self, small=small, large=large)

    def describe(self, *subkeys: str) -> DataFrame:
        """Compute ``n_orders``, min, max, exact median, mean and sample stddev per group."""
        keys = [*self.keys, *subkeys]
        small_summary = self.small.groupBy(keys).agg(
            F.count("*").alias("n_orders"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.median("value").alias("median"),
            mean("value").alias("mean"),
            sample_stddev("value").alias("std"),
        )
        if self.large is None:
            return small_summary
        medians = distributed_medians(self.large, keys).withColumnRenamed(
            "median", "centre"
        )
        large_summary = _summarise_counts(self.large, Lookup(medians, keys))
        return small_summary.unionByName(
            large_summary.withColumnRenamed("centre", "median")
        )


def distributed_medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact ``median`` from ``value`` and ``count``, without collecting it.

    Searches for the lower and upper middle values. Each pass counts the remaining candidates in
    equal-width bins and keeps the bin containing the target rank, until one value is left.
    """
    candidates = counts.withColumn("side", F.explode(F.lit([0, 1])))
    search_keys = [*keys, "side"]
    aggs = (
        F.sum("count").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    rank_offset = F.sum("n").over(
        Window.partitionBy(*search_keys).orderBy("low")
    ) - F.col("n")

    middle_ranks = "posexplode(array((n + 1) DIV 2, n DIV 2 + 1)) AS (side, rank)"
    ranges = (
        counts.groupBy(*keys).agg(*aggs).selectExpr(*keys, "low", "high", middle_ranks)
    )
    range_lookup = Lookup(ranges, search_keys)
    while not range_lookup.table.where("low < high").isEmpty():
        ranges = (
            range_lookup.attach(candidates, spread_by="value")
            .where("value BETWEEN low AND high")
            .groupBy(
                *search_keys,
                "rank",
                F.width_bucket("value", "low", "high", _MEDIAN_SEARCH_BINS),
            )
            .agg(*aggs)
            .withColumn("rank", F.col("rank") - rank_offset)
            .where("rank BETWEEN 1 AND n")
            .select(*search_keys, "rank", "low", "high")
        )
        range_lookup = Lookup(ranges, search_keys)
    return range_lookup.table.groupBy(*keys).agg(F.avg("low").alias("median"))


def _summarise_counts(counts: DataFrame, centres: Lookup) -> DataFrame:
    """Summarise value counts, shifting by a ``centre`` near the mean for numerical stability."""
    moments = (
        centres.attach(counts, spread_by="value")
        .groupBy(*centres.keys, "centre")
        .agg(
            F.sum("count").alias("n_orders"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.expr("sum(count * (value - centre)) / sum(count) AS shift"),
            F.expr("sum(count * pow(value - centre, 2)) / sum(count) AS mean_square"),
        )
    )
    variance = "if(min = max, 0, greatest(mean_square - shift * shift, 0))"
    return moments.withColumns(
        {
            "mean": F.expr("greatest(min, least(max, centre + shift))"),
            "std": F.expr(f"sqrt({variance} * try_divide(n_orders, n_orders - 1))"),
        }
    ).drop("shift", "mean_square")


def _z_score(value_col: str) -> Column:
    return F.try_divide(F.col(value_col) - F.col("group_mean"), "group_std")


def _is_within(z_score: Column, threshold: float) -> Column:
    return F.coalesce(F.abs(z_score) <= threshold + _Z_SCORE_TOLERANCE, F.lit(False))
