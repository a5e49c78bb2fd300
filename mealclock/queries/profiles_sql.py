"""DuckDB SQL equivalents of the queries in :mod:`mealclock.queries.profiles`."""

from mealclock.queries.shared_sql import (
    HISTORY,
    format_each,
    modal_categories,
    with_z_scores,
)

_STATISTICS = ("min", "max", "median", "mean", "std")

STORE_PROFILE = format_each("store_est_time_prep_per_item_{0}", _STATISTICS)
WEEKDAY_PROFILE = format_each(
    "store_day_of_week_est_time_prep_per_item_{0}", _STATISTICS
)
CATEGORY_PROFILE = format_each("category_est_time_prep_per_item_{0}", _STATISTICS)

TOTAL_PREP = """
    total_items * store_est_time_prep_per_item_median AS store_est_median_total_prep_time,
    total_items * store_est_time_prep_per_item_mean AS store_est_mean_total_prep_time,
    total_items * store_day_of_week_est_time_prep_per_item_median
        AS store_day_median_total_prep_time,
    total_items * store_day_of_week_est_time_prep_per_item_mean AS store_day_mean_total_prep_time
"""


def usable_prep(orders: str) -> str:
    """Return SQL for the orders eligible for profiles: non-null store and positive prep time."""
    return f"(SELECT * FROM {orders} WHERE store_id IS NOT NULL AND prep > 0)"


def _profile_aggregates(prefix: str) -> str:
    return f"""
        count(*) AS n_orders,
        min(prep) AS {prefix}_est_time_prep_per_item_min,
        max(prep) AS {prefix}_est_time_prep_per_item_max,
        median(prep) AS {prefix}_est_time_prep_per_item_median,
        avg(prep) AS {prefix}_est_time_prep_per_item_mean,
        stddev_samp(prep) AS {prefix}_est_time_prep_per_item_std
    """


def store_profiles(orders: str) -> str:
    """Return SQL for the prep time profiles of ``orders`` by store, excluding outliers."""
    z_scores = with_z_scores(usable_prep(orders), "store_id", "prep")
    return f"SELECT store_id, {_profile_aggregates('store')} FROM {z_scores} WHERE kept GROUP BY store_id"


def weekday_profiles(orders: str) -> str:
    """Return SQL for the prep time profiles of ``orders`` by store and weekday."""
    return f"""
        SELECT store_id, created_day_of_week, {_profile_aggregates("store_day_of_week")}
        FROM {usable_prep(orders)} GROUP BY store_id, created_day_of_week
    """


_ORDERS_WITH_CATEGORY = (
    f"(SELECT * FROM {HISTORY} JOIN {modal_categories('deliveries')} USING (store_id))"
)
CATEGORY_PREP_ZSCORES = with_z_scores(
    usable_prep(_ORDERS_WITH_CATEGORY), "clean_store_primary_category", "prep"
)

STORE_PREP_ZSCORES = f"""
    SELECT order_id, store_id, prep, group_mean AS store_mean, group_std AS store_std, z_score, kept
    FROM {with_z_scores(usable_prep(HISTORY), "store_id", "prep")}
"""

STORE_PREP_STATS = store_profiles(HISTORY)

STORE_WEEKDAY_PREP_STATS = weekday_profiles(HISTORY)

CATEGORY_PREP_STATS = f"""
    SELECT clean_store_primary_category, {_profile_aggregates("category")}
    FROM {CATEGORY_PREP_ZSCORES} WHERE kept GROUP BY clean_store_primary_category
"""

_ORDERS_WITH_PROFILES = f"""
    {HISTORY}
    JOIN ({STORE_PREP_STATS}) USING (store_id)
    JOIN ({STORE_WEEKDAY_PREP_STATS}) USING (store_id, created_day_of_week)
"""

ATTACH_STORE_PROFILES = f"""
    SELECT order_id, store_id, created_day_of_week, {STORE_PROFILE}, {WEEKDAY_PROFILE}
    FROM {_ORDERS_WITH_PROFILES}
"""

TOTAL_PREP_ESTIMATES = (
    f"SELECT order_id, store_id, total_items, {TOTAL_PREP} FROM {_ORDERS_WITH_PROFILES}"
)

ATTACH_CATEGORY_STATS = f"""
    SELECT order_id, clean_store_primary_category, {CATEGORY_PROFILE}
    FROM {_ORDERS_WITH_CATEGORY} JOIN ({CATEGORY_PREP_STATS}) USING (clean_store_primary_category)
"""
