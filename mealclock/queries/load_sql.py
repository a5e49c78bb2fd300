"""DuckDB SQL equivalents of the queries in :mod:`mealclock.queries.load`."""

from mealclock.queries.shared_sql import HISTORY, LOAD_COLUMNS, format_each

HOURLY_MEANS = (
    format_each("market_hour_mean_{0}", LOAD_COLUMNS)
    + ", "
    + format_each("hour_mean_{0}", LOAD_COLUMNS)
)
WEEKDAY_MEANS = (
    format_each("market_day_mean_{0}", LOAD_COLUMNS)
    + ", "
    + format_each("created_day_mean_{0}", LOAD_COLUMNS)
)

ABUNDANCES = format_each(
    """
    {0}_mean_total_onshift_dashers / nullif({0}_mean_total_outstanding_orders, 0)
        AS {0}_onshift_outs_avg,
    onshift_to_outstanding / nullif({0}_onshift_outs_avg, 0) AS {0}_onshift_to_outstanding_abd,
    {0}_mean_total_busy_dashers / nullif({0}_mean_total_outstanding_orders, 0) AS {0}_busy_outs_avg,
    busy_to_outstanding / nullif({0}_busy_outs_avg, 0) AS {0}_busy_to_outstanding_abd,
    total_outstanding_orders / nullif({0}_mean_total_outstanding_orders, 0) AS {0}_outs_order_abd,
    total_busy_dashers / nullif({0}_mean_total_busy_dashers, 0) AS {0}_busy_dasher_abd
    """,
    ("market_hour", "hour"),
)


def supply_ratios(orders: str, history: str) -> str:
    """Return SQL for the supply columns of ``orders``, with fill values from ``history``."""
    return f"""
        WITH fill AS (
            SELECT total_onshift_dashers AS on_shift, on_shift - total_busy_dashers AS available
            FROM {history} ORDER BY order_id LIMIT 1 OFFSET 1
        )
        SELECT order_id,
            onshift - busy AS available_dashers,
            outstanding - onshift AS orders_without_dashers,
            CASE WHEN outstanding <> 0 THEN (onshift - busy) / outstanding
                WHEN outstanding = 0 AND onshift <> busy THEN (SELECT available FROM fill)
                END AS available_to_outstanding,
            CASE WHEN busy <> 0 THEN onshift / busy
                WHEN busy = 0 AND onshift <> 0 THEN (SELECT on_shift FROM fill)
                END AS busy_to_onshift,
            coalesce(busy / nullif(outstanding, 0), 0) AS busy_to_outstanding,
            CASE WHEN outstanding <> 0 THEN onshift / outstanding
                WHEN outstanding = 0 AND onshift <> 0 THEN 0 END AS onshift_to_outstanding
        FROM (
            SELECT order_id, total_onshift_dashers AS onshift, total_busy_dashers AS busy,
                total_outstanding_orders AS outstanding
            FROM {orders}
        )
    """


def hourly_means(history: str) -> str:
    """Return SQL for the mean load in ``history`` by hour, per market and overall."""
    return f"""
        SELECT * FROM (
            SELECT market_id, created_hour_of_day, count(*) AS n_orders,
                {format_each("avg({0}) AS market_hour_mean_{0}", LOAD_COLUMNS)}
            FROM {history} WHERE market_id IS NOT NULL GROUP BY ALL
        ) JOIN (
            SELECT created_hour_of_day, {format_each("avg({0}) AS hour_mean_{0}", LOAD_COLUMNS)}
            FROM {history} GROUP BY ALL
        ) USING (created_hour_of_day)
    """


def weekday_means(history: str) -> str:
    """Return SQL for the mean load in ``history`` by weekday, per market and across all markets."""
    return f"""
        SELECT * FROM (
            SELECT market_id, created_day_of_week, count(*) AS n_orders,
                {format_each("avg({0}) AS market_day_mean_{0}", LOAD_COLUMNS)}
            FROM {history} WHERE market_id IS NOT NULL GROUP BY ALL
        ) JOIN (
            SELECT created_day_of_week, {format_each("avg({0}) AS created_day_mean_{0}", LOAD_COLUMNS)}
            FROM {history} WHERE market_id IS NOT NULL GROUP BY ALL
        ) USING (created_day_of_week)
    """


SUPPLY_RATIOS = supply_ratios(HISTORY, HISTORY)

HOURLY_LOAD_MEANS = hourly_means(HISTORY)

WEEKDAY_LOAD_MEANS = weekday_means(HISTORY)

RELATIVE_ABUNDANCES = f"""
    SELECT order_id, {HOURLY_MEANS}, {ABUNDANCES}
    FROM {HISTORY}
    JOIN ({SUPPLY_RATIOS}) USING (order_id)
    JOIN ({HOURLY_LOAD_MEANS}) USING (market_id, created_hour_of_day)
"""

ATTACH_WEEKDAY_LOAD = f"""
    SELECT order_id, market_id, created_day_of_week, {WEEKDAY_MEANS}
    FROM {HISTORY} JOIN ({WEEKDAY_LOAD_MEANS}) USING (market_id, created_day_of_week)
"""
