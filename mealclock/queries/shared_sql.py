"""DuckDB SQL fragments shared by several queries.

They are deliberately independent of the Spark code, so that tests catch a bug in either one.
"""

from __future__ import annotations

from collections.abc import Iterable

LOAD_COLUMNS = (
    "total_outstanding_orders",
    "total_onshift_dashers",
    "total_busy_dashers",
)
COUNTS = (
    "total_items",
    "subtotal",
    "num_distinct_items",
    "min_item_price",
    "max_item_price",
)
DOUBLES = (
    "total_onshift_dashers",
    "total_busy_dashers",
    "total_outstanding_orders",
    "estimated_order_place_duration",
    "estimated_store_to_consumer_driving_duration",
)
NUMERICS = COUNTS + DOUBLES
FIELDS = (
    "market_id",
    "created_at",
    "actual_delivery_time",
    "store_id",
    "store_primary_category",
    "order_protocol",
    *NUMERICS,
)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in names)


def nullify_non_finite(columns: Iterable[str]) -> str:
    """Build a select list of all columns, replacing NaN and infinity in ``columns`` with NULL."""
    return f"* REPLACE ({format_each('CASE WHEN isfinite({0}) THEN {0} END AS {0}', columns)})"


def uniform_hash(salt: str) -> str:
    """Build an expression that hashes the order id and ``salt`` to a uniform value in [0, 1)."""
    return f"(('0x' || substr(md5(order_id || ':{salt}'), 1, 8))::BIGINT / 4294967296)"


def split(test_fraction: float = 0.2) -> str:
    """Build an expression that assigns each order to the train or test split."""
    return (
        f"CASE WHEN {uniform_hash('42')} < {test_fraction} THEN 'test' ELSE 'train' END"
    )


def with_time_columns(table: str) -> str:
    """Build a subquery that adds durations, hour and weekday to the orders in ``table``."""
    return f"""(
        SELECT *,
            epoch(actual_delivery_time - created_at) AS duration,
            estimated_order_place_duration + estimated_store_to_consumer_driving_duration
                AS est_time_non_prep,
            (duration - est_time_non_prep) / nullif(total_items, 0) AS prep,
            hour(created_at)::INT AS created_hour_of_day,
            (isodow(created_at) - 1)::INT AS created_day_of_week
        FROM (SELECT {nullify_non_finite(DOUBLES)} FROM {table})
    )"""


def modal_categories(orders: str) -> str:
    """Build a subquery that returns each store's most frequent category."""
    return f"""(
        SELECT store_id, store_primary_category AS clean_store_primary_category
        FROM {orders}
        WHERE store_id IS NOT NULL AND store_primary_category IS NOT NULL
        GROUP BY store_id, store_primary_category
        QUALIFY row_number() OVER (
            PARTITION BY store_id ORDER BY count(*) DESC, store_primary_category
        ) = 1
    )"""


def with_z_scores(table: str, keys: str, value: str) -> str:
    """Build a subquery that adds the group mean and stddev, the z-score and an inlier flag."""
    return f"""(
        SELECT *, ({value} - group_mean) / nullif(group_std, 0) AS z_score,
            coalesce(round(abs(z_score), 12) <= 3, false) AS kept
        FROM (
            SELECT *, avg({value}) OVER peers AS group_mean,
                CASE WHEN count(*) OVER peers = 1 THEN NULL
                    WHEN min({value}) OVER peers = max({value}) OVER peers THEN 0
                    ELSE stddev_samp({value}) OVER peers END AS group_std
            FROM {table} WINDOW peers AS (PARTITION BY {keys})
        )
    )"""


HISTORY = with_time_columns("deliveries")
NEW_ORDERS = with_time_columns(
    "(SELECT DISTINCT *, NULL::TIMESTAMP AS actual_delivery_time FROM new_orders)"
)
LATEST_MESSAGES = with_time_columns("""(
    SELECT * FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, message_id DESC) = 1
)""")
