"""Store-level aggregations: food category and order volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealclock.operators.lookup import Lookup
from mealclock.runtime import materialize
from mealclock.schema import CATEGORY, CLEAN_CATEGORY

N_TOP_STORES = 10

# With this many counters, the error in a count is at most about 0.02 percent of all orders.
_TRACKED_STORES = 10_000
# Sketches of 2 ** 14 hashes estimate a distinct count with a standard error of 0.8 percent.
_DISTINCT_SKETCH_BITS = 14


def store_categories(orders: DataFrame) -> DataFrame:
    """Return each store's most frequent category, omitting stores with only null categories."""
    return store_categories_from_counts(orders.withColumn("count", F.lit(1)))


def store_categories_from_counts(partial_counts: DataFrame) -> DataFrame:
    """Compute :func:`store_categories` from pre-aggregated rows with an order ``count``."""
    non_null = partial_counts.dropna(subset=["store_id", CATEGORY])
    counts = non_null.groupBy("store_id", CATEGORY).agg(F.sum("count").alias("count"))
    return counts.groupBy("store_id").agg(_modal_category().alias(CLEAN_CATEGORY))


def fit_categories(orders: DataFrame) -> Lookup:
    """Build a lookup of :func:`store_categories` to join to these or future orders."""
    return Lookup(store_categories(orders), ["store_id"])


def with_clean_category(orders: DataFrame) -> DataFrame:
    """Add the store's most frequent category to every order, even if the order's own differs."""
    return fit_categories(orders).attach(orders, "left")


def category_sets(orders: DataFrame) -> DataFrame:
    """Return each store's order count, distinct categories and most frequent category."""
    return (
        _category_counts(orders)
        .groupBy("store_id")
        .agg(
            F.sum("count").alias("n_orders"),
            F.sort_array(F.collect_list(CATEGORY)).alias("categories"),
            F.bool_or(F.isnull(CATEGORY)).alias("has_missing"),
            _modal_category().alias("modal_category"),
        )
    )


def order_counts(orders: DataFrame) -> DataFrame:
    """Count the orders per store as ``store_orders``."""
    with_store = orders.where("store_id IS NOT NULL")
    return with_store.groupBy("store_id").agg(F.count("*").alias("store_orders"))


def busiest_stores(orders: DataFrame, n: int = N_TOP_STORES) -> DataFrame:
    """Return the top ``n`` stores by order count with ``store_rank``; ties go to the lower ID."""
    return _rank_top_stores(order_counts(orders), n)


def orders_of_busiest_stores(orders: DataFrame, n: int = N_TOP_STORES) -> DataFrame:
    """Return all orders of the ``n`` busiest stores, with ``store_rank`` and ``store_orders``."""
    return orders.join(F.broadcast(busiest_stores(orders, n)), "store_id")


def approximate_busiest_stores(orders: DataFrame, n: int = N_TOP_STORES) -> DataFrame:
    """Approximate :func:`busiest_stores` with a frequent-items sketch to avoid a shuffle by store.

    The sketch only reports stores whose count exceeds its error bound. If it reports fewer than
    ``n``, fall back to exact counts.
    """
    approx_counts = materialize(
        orders.where("store_id IS NOT NULL")
        .selectExpr(
            f"approx_top_k(store_id, {_TRACKED_STORES}, {_TRACKED_STORES}) AS stores"
        )
        .selectExpr("inline(stores) AS (store_id, store_orders)")
    )
    return (
        _rank_top_stores(approx_counts, n)
        if approx_counts.count() >= n
        else busiest_stores(orders, n)
    )


def approximate_store_counts(orders: DataFrame) -> DataFrame:
    """Estimate the number of distinct stores per market and in the whole table.

    One scan builds a theta sketch per market; the overall estimate comes from their union.
    """
    market_sketches = materialize(
        orders.groupBy("market_id").agg(
            F.count("*").alias("n_orders"),
            F.theta_sketch_agg("store_id", _DISTINCT_SKETCH_BITS).alias("stores"),
        )
    )
    total = F.theta_sketch_estimate(F.theta_union_agg("stores", _DISTINCT_SKETCH_BITS))
    return market_sketches.where("market_id IS NOT NULL").select(
        "market_id",
        "n_orders",
        F.theta_sketch_estimate("stores").alias("approx_stores"),
        F.lit(market_sketches.agg(total).first()[0])
        .cast("long")
        .alias("approx_all_stores"),
    )


def _category_counts(orders: DataFrame) -> DataFrame:
    return orders.where("store_id IS NOT NULL").groupBy("store_id", CATEGORY).count()


def _modal_category() -> Column:
    """Return the non-null category with the highest count; ties go to the lowest by code point."""
    sort_key = F.when(F.isnotnull(CATEGORY), F.struct(-F.col("count"), CATEGORY))
    return F.min_by(CATEGORY, sort_key)


def _rank_top_stores(counts: DataFrame, n: int) -> DataFrame:
    sort_order = (F.desc("store_orders"), F.asc("store_id"))
    top_stores = counts.orderBy(*sort_order).limit(n)
    return top_stores.withColumn(
        "store_rank", F.row_number().over(Window.orderBy(*sort_order))
    )
