"""DuckDB SQL equivalents of the queries in :mod:`mealclock.queries.orders`."""

from mealclock.queries.shared_sql import (
    FIELDS,
    HISTORY,
    uniform_hash,
    format_each,
    modal_categories,
    split,
)

PREVIEW_ORDERS = f"SELECT order_id, {format_each('{0}', FIELDS)} FROM {HISTORY} ORDER BY order_id LIMIT 5"

PROFILE_ORDER_COLUMNS = f"WITH history AS {HISTORY}" + format_each(
    """
    SELECT '{0}' AS column_name,
        CASE typeof(min({0})) WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(typeof(min({0}))) END AS data_type,
        count(*) AS n_rows, count(*) - count({0}) AS n_missing, count(DISTINCT {0}) AS n_distinct
    FROM history
    """,
    ("order_id", *FIELDS),
    "UNION ALL",
)

LOOKUP_ORDERS = """
    WITH shown AS (
        SELECT order_id, market_id, store_id, store_primary_category, created_at, subtotal
        FROM deliveries
    )
    SELECT 'store' AS lookup, * FROM shown WHERE store_id = 5477
    UNION ALL
    SELECT 'market_subtotal', * FROM shown WHERE market_id = 1 AND subtotal = 3441
"""

STORE_ORDER_COUNTS = """
    SELECT store_id, count(*) AS store_orders
    FROM deliveries WHERE store_id IS NOT NULL GROUP BY store_id
"""

STORE_CATEGORY_SETS = f"""
    SELECT store_id, count(*) AS n_orders,
        list_sort(list_distinct(list(store_primary_category))) AS categories,
        bool_or(store_primary_category IS NULL) AS has_missing,
        any_value(clean_store_primary_category) AS modal_category
    FROM deliveries LEFT JOIN {modal_categories("deliveries")} USING (store_id)
    WHERE store_id IS NOT NULL
    GROUP BY store_id
"""

IMPUTE_STORE_CATEGORY = f"""
    SELECT order_id, store_id, store_primary_category, clean_store_primary_category
    FROM deliveries LEFT JOIN {modal_categories("deliveries")} USING (store_id)
"""

TOP_STORE_ORDERS = f"""
    WITH ranked AS (
        SELECT *, (row_number() OVER (ORDER BY store_orders DESC, store_id))::INT AS store_rank
        FROM ({STORE_ORDER_COUNTS})
    )
    SELECT order_id, store_id, store_rank, store_orders, duration
    FROM {HISTORY} JOIN ranked USING (store_id)
    WHERE store_rank <= 10
"""

REMOVE_OUTLIERS = f"""
    SELECT order_id, store_id, duration, est_time_non_prep
    FROM {HISTORY} WHERE est_time_non_prep < duration AND duration < 86400
"""

COMPLETE_ORDERS = f"""
    SELECT order_id, {format_each("{0}", FIELDS)}, duration
    FROM (
        SELECT * REPLACE (clean_store_primary_category AS store_primary_category)
        FROM {HISTORY} LEFT JOIN {modal_categories("deliveries")} USING (store_id)
    )
    WHERE duration < 86400 AND {format_each("{0} IS NOT NULL", FIELDS, " AND ")}
"""

ORDER_DURATIONS = f"""
    SELECT order_id, duration AS actual_total_delivery_duration, est_time_non_prep,
        prep AS est_time_prep_per_item, created_hour_of_day, created_day_of_week
    FROM {HISTORY}
"""

TRAIN_TEST_SPLIT = f"""
    SELECT order_id, {split(0.2)} AS split, {split(0.3)} AS split_30 FROM deliveries
"""

KFOLD_ASSIGN = f"""
    SELECT *, count(*) OVER (PARTITION BY fold) AS fold_size
    FROM (
        SELECT order_id, floor(5 * {uniform_hash("fold:42")})::INT AS fold
        FROM deliveries WHERE {split()} = 'train'
    )
"""
