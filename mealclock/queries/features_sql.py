"""DuckDB SQL equivalents of the queries in :mod:`mealclock.queries.features`."""

from mealclock.queries import load_sql, profiles_sql
from mealclock.queries.shared_sql import (
    HISTORY,
    NEW_ORDERS,
    NUMERICS,
    format_each,
    modal_categories,
    split,
)

_DUMMY_SOURCES = (
    "clean_store_primary_category",
    "market_id",
    "order_protocol",
    "created_hour_of_day",
    "created_day_of_week",
)
_IS_VALID_DURATION = "est_time_non_prep < duration AND duration < 86400"


def _enrich_orders(orders: str) -> str:
    """Return SQL for the features and dummy names of ``orders``, fitted on the ``history`` CTE."""
    return f"""(
        SELECT order_id, duration, [{format_each("'{0}__' || {0}", _DUMMY_SOURCES)}] AS dummies,
            {format_each("{0}", NUMERICS)}, est_time_non_prep, supply.* EXCLUDE (order_id),
            {load_sql.HOURLY_MEANS}, {load_sql.ABUNDANCES}, {load_sql.WEEKDAY_MEANS},
            {profiles_sql.STORE_PROFILE}, {profiles_sql.WEEKDAY_PROFILE}, {profiles_sql.TOTAL_PREP}
        FROM {orders}
        JOIN ({load_sql.supply_ratios(orders, "history")}) AS supply USING (order_id)
        JOIN hourly USING (market_id, created_hour_of_day)
        JOIN daily USING (market_id, created_day_of_week)
        JOIN stores USING (store_id)
        JOIN store_days USING (store_id, created_day_of_week)
        LEFT JOIN categories USING (store_id)
    )"""


def _history_ctes(history: str) -> str:
    return f"""
        WITH history AS MATERIALIZED {history},
        hourly AS MATERIALIZED ({load_sql.hourly_means("history")}),
        daily AS MATERIALIZED ({load_sql.weekday_means("history")}),
        stores AS MATERIALIZED ({profiles_sql.store_profiles("history")}),
        store_days AS MATERIALIZED ({profiles_sql.weekday_profiles("history")}),
        categories AS MATERIALIZED {modal_categories("history")},
        vocabulary AS MATERIALIZED (
            SELECT list_distinct(flatten(list(dummies))) AS known
            FROM {_enrich_orders("history")} WHERE {_IS_VALID_DURATION}
        )
    """


def feature_table(history: str, orders: str = "history", labelled: bool = True) -> str:
    """Return SQL for the null-free feature rows of ``orders``, fitted on ``history``."""
    features = "COLUMNS(* EXCLUDE (order_id, duration, dummies, known))"
    return f"""
        {_history_ctes(history)}
        SELECT order_id, {"duration::FLOAT AS actual_total_delivery_duration," if labelled else ""}
            {features}::FLOAT,
            list_filter(dummies, lambda name: list_contains(known, name)) AS active_dummies
        FROM (SELECT *, (SELECT known FROM vocabulary) AS known FROM {_enrich_orders(orders)})
        WHERE {features} IS NOT NULL AND {_IS_VALID_DURATION if labelled else "true"}
    """


BUILD_FEATURE_TABLE = feature_table(HISTORY)

CATEGORY_FEATURE_TABLE = f"""
    SELECT plain.* EXCLUDE (active_dummies), COLUMNS('^category_est_')::FLOAT, active_dummies
    FROM ({BUILD_FEATURE_TABLE}) AS plain
    JOIN ({profiles_sql.ATTACH_CATEGORY_STATS}) USING (order_id)
"""

LEAK_FREE_FEATURE_TABLE = f"""
    SELECT order_id, {split()} AS split, * EXCLUDE (order_id)
    FROM ({feature_table(f"(SELECT * FROM {HISTORY} WHERE {split()} = 'train')", HISTORY)})
"""

NEW_ORDER_FEATURES = feature_table(HISTORY, NEW_ORDERS, labelled=False)

ONE_HOT_VOCABULARY = f"""
    WITH known AS ({_history_ctes(HISTORY)} SELECT unnest(known) AS dummy_name FROM vocabulary),
    used AS (
        SELECT dummy_name, count(*) AS n
        FROM (SELECT unnest(active_dummies) AS dummy_name FROM ({BUILD_FEATURE_TABLE}))
        GROUP BY dummy_name
    ),
    parts AS (
        SELECT dummy_name, split_part(dummy_name, '__', 1) AS source_column,
            CASE WHEN source_column <> 'clean_store_primary_category'
                THEN TRY_CAST(split_part(dummy_name, '__', 2) AS BIGINT) END AS number
        FROM known
    )
    SELECT dummy_name, source_column,
        (row_number() OVER (PARTITION BY source_column ORDER BY number, dummy_name) - 1)::INT
            AS value_rank,
        coalesce(n, 0) AS n_orders
    FROM parts LEFT JOIN used USING (dummy_name)
"""

# Append an all-NULL row so that every column is still reported when the table is empty.
RELOAD_FEATURE_TABLE = f"""
    WITH features AS MATERIALIZED ({BUILD_FEATURE_TABLE}),
    cells AS (
        FROM (
            SELECT * EXCLUDE (order_id, active_dummies) FROM features
            UNION ALL BY NAME SELECT NULL::FLOAT AS subtotal
        ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    )
    SELECT column_name,
        if(column_name = 'actual_total_delivery_duration', 'label', 'numeric') AS role,
        count(cell) AS n_values, min(cell)::DOUBLE AS min_value, max(cell)::DOUBLE AS max_value,
        avg(cell::DOUBLE) AS mean_value
    FROM cells GROUP BY column_name
    UNION ALL
    SELECT dummy_name, 'dummy', n, floor(share), ceil(share), share
    FROM (
        SELECT *, n_orders / nullif(n, 0) AS share
        FROM (SELECT *, (SELECT count(*) FROM features) AS n FROM ({ONE_HOT_VOCABULARY}))
    )
"""

FEATURE_ROW_LOSSES = f"""
    WITH outcomes AS (
        SELECT order_id, CASE
            WHEN market_id IS NULL THEN 'no_market'
            WHEN created_at IS NULL THEN 'no_created_at'
            WHEN overall.n_orders IS NULL THEN 'no_store_profile'
            WHEN by_day.n_orders IS NULL THEN 'no_weekday_profile'
            WHEN ({_IS_VALID_DURATION}) IS NOT TRUE THEN 'duration_rule'
            WHEN order_id NOT IN (SELECT order_id FROM ({BUILD_FEATURE_TABLE})) THEN 'missing_value'
            ELSE 'kept' END AS outcome
        FROM {HISTORY}
        LEFT JOIN ({profiles_sql.STORE_PREP_STATS}) AS overall USING (store_id)
        LEFT JOIN ({profiles_sql.STORE_WEEKDAY_PREP_STATS}) AS by_day
            USING (store_id, created_day_of_week)
    )
    SELECT outcome, count(order_id) AS n_orders
    FROM unnest([
        'no_market', 'no_created_at', 'no_store_profile', 'no_weekday_profile',
        'duration_rule', 'missing_value', 'kept'
    ]) AS rules (outcome)
    LEFT JOIN outcomes USING (outcome)
    GROUP BY outcome
"""

_DURATIONS = f"""(
    SELECT order_id, duration FROM {HISTORY} SEMI JOIN ({BUILD_FEATURE_TABLE}) USING (order_id)
)"""

DURATION_ZSCORES = f"""
    SELECT *,
        (duration - avg(duration) OVER ()) / nullif(stddev_pop(duration) OVER (), 0) AS z_score
    FROM {_DURATIONS}
"""

DURATION_HISTOGRAM = f"""
    WITH durations AS MATERIALIZED (
        SELECT duration, min(duration) OVER () AS low, max(duration) OVER () AS high
        FROM {_DURATIONS}
    ),
    counts AS (
        SELECT least(25, 1 + floor(25 * (duration - low) / (high - low))) AS bin, count(*) AS n
        FROM durations GROUP BY ALL
    ),
    bins AS (
        SELECT unnest(range(1, 26))::INT AS bin, low, (high - low) / 25 AS width,
            avg(duration) AS centre, stddev_pop(duration) AS deviation
        FROM durations WHERE low < high GROUP BY low, high
    )
    SELECT bins.bin, (low + (bins.bin - 1) * width - centre) / deviation AS z_low,
        (low + bins.bin * width - centre) / deviation AS z_high, coalesce(n, 0) AS n_orders
    FROM bins LEFT JOIN counts ON bins.bin = counts.bin
"""

_FEATURE = "COLUMNS(* EXCLUDE (order_id, split, active_dummies))::DOUBLE"
_OVER_TRAIN_ROWS = "FILTER (split = 'train') OVER ()"

# A dummy that is 1 in a fraction p of the training rows standardises to (1 - p) / s when set and
# to -p / s otherwise, where s = sqrt(p * (1 - p)), or 1 if the variance is 0.
STANDARD_SCALE_FEATURES = f"""
    WITH features AS MATERIALIZED (
        SELECT * EXCLUDE (actual_total_delivery_duration), {split()} AS split
        FROM ({BUILD_FEATURE_TABLE})
    ),
    active AS (SELECT order_id, split, unnest(active_dummies) AS dummy FROM features),
    shares AS (
        SELECT *, coalesce(nullif(p * (1 - p), 0), 1) AS variance
        FROM (
            SELECT dummy, count_if(split = 'train')
                / (SELECT count(*) FROM features WHERE split = 'train') AS p
            FROM active GROUP BY dummy
        )
    ),
    squares AS (
        SELECT order_id, (SELECT sum(p * p / variance) FROM shares) + sum((1 - 2 * p) / variance)
            AS dummy_squares
        FROM active JOIN shares USING (dummy) GROUP BY order_id
    ),
    scaled AS (
        SELECT order_id, split,
            ({_FEATURE} - avg({_FEATURE}) {_OVER_TRAIN_ROWS})
            / coalesce(nullif(stddev_pop({_FEATURE}) {_OVER_TRAIN_ROWS}, 0), 1)
        FROM features
    )
    SELECT * FROM scaled JOIN squares USING (order_id)
"""

SPARSE_ORDER_VECTORS = f"""
    WITH
    repaired AS (FROM deliveries LEFT JOIN {modal_categories("deliveries")} USING (store_id)),
    cells(order_id, family, number, name) AS (
        SELECT order_id, 1, market_id, 'market_id__' || market_id FROM repaired
        UNION ALL
        SELECT order_id, 2, 0, 'store_primary_category__' || clean_store_primary_category
        FROM repaired
        UNION ALL
        SELECT order_id, 3, order_protocol, 'order_protocol__' || order_protocol FROM repaired
        UNION ALL
        SELECT order_id, 4, store_id, 'store_id__' || store_id FROM repaired
    ),
    placed AS (
        SELECT *, (dense_rank() OVER (ORDER BY family, number, name) - 1)::INT AS place
        FROM cells
        WHERE name IS NOT NULL
    ),
    listed AS (
        SELECT order_id, list(place ORDER BY place) AS places, list(name ORDER BY place) AS names
        FROM placed
        GROUP BY order_id
    )
    SELECT
        order_id,
        (SELECT count(DISTINCT place) FROM placed)::INT AS vector_size,
        coalesce(places, []) AS positions,
        coalesce(names, []) AS active_dummies
    FROM deliveries LEFT JOIN listed USING (order_id)
"""
