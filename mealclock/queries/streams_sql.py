"""DuckDB reference SQL for the final results of :mod:`mealclock.queries.streams`."""

from mealclock.queries import load_sql
from mealclock.queries.evaluation_sql import baselines
from mealclock.queries.ingest_sql import PARSED_LINES
from mealclock.queries.profiles_sql import usable_prep
from mealclock.queries.shared_sql import (
    FIELDS,
    HISTORY,
    LATEST_MESSAGES,
    LOAD_COLUMNS,
    NEW_ORDERS,
    format_each,
)

STREAM_INGEST_EXPORT = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_skipped) AS n_skipped,
        count(reason) AS n_rejected, count(*) FILTER (is_accepted) AS n_accepted,
        max(created_at) FILTER (is_accepted) AS latest_created_at
    FROM {PARSED_LINES} GROUP BY file_name
"""

STREAM_LATEST_ORDERS = f"""
    SELECT order_id, message_id, updated_at, {format_each("{0}", FIELDS)}, duration FROM {LATEST_MESSAGES}
"""

STREAM_STORE_PREP_MOMENTS = f"""
    SELECT store_id, count(*) AS n_orders, avg(prep) AS prep_mean, stddev_samp(prep) AS prep_std
    FROM {usable_prep(LATEST_MESSAGES)} GROUP BY store_id
"""

STREAM_BASELINE_ERRORS = f"""
    WITH errors AS (
        SELECT placed.market_id, placed.created_at::DATE AS created_date,
            epoch(message.actual_delivery_time - placed.created_at) - baseline AS residual
        FROM {NEW_ORDERS} AS placed
        LEFT JOIN {baselines()} USING (store_id)
        LEFT JOIN {LATEST_MESSAGES} AS message USING (order_id)
    )
    SELECT market_id, created_date, count(*) AS n_orders, count(residual) AS n_scored,
        avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse
    FROM errors WHERE market_id IS NOT NULL AND created_date IS NOT NULL
    GROUP BY market_id, created_date
"""

STREAM_HOURLY_LOAD_MEANS = f"""
    SELECT market_id, created_hour_of_day, n_orders, {format_each("market_hour_mean_{0}", LOAD_COLUMNS)}
    FROM ({load_sql.hourly_means(NEW_ORDERS)})
"""

STREAM_RELATIVE_ABUNDANCES = f"""
    SELECT order_id, {load_sql.ABUNDANCES}
    FROM {NEW_ORDERS}
    JOIN ({load_sql.supply_ratios(NEW_ORDERS, HISTORY)}) USING (order_id)
    JOIN ({load_sql.HOURLY_LOAD_MEANS}) USING (market_id, created_hour_of_day)
"""
