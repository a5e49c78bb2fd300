"""DuckDB SQL equivalents of the queries in :mod:`mealclock.queries.ingest`."""

from mealclock.queries.features_sql import feature_table
from mealclock.queries.profiles_sql import store_profiles
from mealclock.queries.shared_sql import (
    DOUBLES,
    FIELDS,
    HISTORY,
    LATEST_MESSAGES,
    format_each,
    with_time_columns,
)

_TIMESTAMP_COLUMNS = ("created_at", "actual_delivery_time")
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'


def _parse_field(name: str) -> str:
    raw_value = f"cells[{FIELDS.index(name) + 1}]"
    if name == "store_primary_category":
        return f"{raw_value} AS {name}"
    if name in _TIMESTAMP_COLUMNS:
        pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
        cast_expr = (
            f"if({raw_value} LIKE '0000%', NULL, TRY_CAST({raw_value} AS TIMESTAMP))"
        )
    elif name in DOUBLES:
        pattern = r"-?\d+(\.\d+)?"
        cast_expr = f"TRY_CAST({raw_value} AS DOUBLE)"
    else:
        pattern = r"-?\d+(\.0+)?"
        cast_expr = f"TRY_CAST(split_part({raw_value}, '.', 1) AS BIGINT)"
    return f"CASE WHEN regexp_full_match({raw_value}, '{pattern}') THEN {cast_expr} END AS {name}"


_FIRST_INVALID_COLUMN = " ".join(
    f"WHEN {name} IS NULL AND cells[{position}] IS NOT NULL THEN '{name}'"
    for position, name in enumerate(FIELDS, start=1)
)

PARSED_LINES = f"""(
    WITH cut AS (
        SELECT *, list_transform(
            regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1),
            lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
        ) AS texts
        FROM export_lines
    ),
    cleared AS MATERIALIZED (
        SELECT line_id, file_name,
            list_transform(texts, lambda cell:
                if(cell IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL'), NULL, cell)) AS cells,
            regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN}){{16}}') AS is_record,
            coalesce(line_text, '') = ''
                OR split_part(line_text, ',', 1) IN ('market_id', '"market_id"') AS is_skipped
        FROM cut
    ),
    typed AS MATERIALIZED (SELECT *, {", ".join(map(_parse_field, FIELDS))} FROM cleared)
    SELECT *,
        CASE WHEN NOT is_record THEN NULL {_FIRST_INVALID_COLUMN} END AS bad_column,
        CASE WHEN is_skipped THEN NULL
            WHEN NOT is_record THEN 'field_count'
            WHEN bad_column IN {_TIMESTAMP_COLUMNS} THEN 'bad_time'
            WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason,
        NOT is_skipped AND reason IS NULL AS is_accepted
    FROM typed
)"""

INGEST_ORDER_EXPORT = f"""
    SELECT line_id AS order_id, {format_each("{0}", FIELDS)} FROM {PARSED_LINES} WHERE is_accepted
"""

VALIDATE_ORDER_EXPORT = f"""
    SELECT line_id, file_name, reason, bad_column FROM {PARSED_LINES} WHERE reason IS NOT NULL
"""

EXPORT_TO_FEATURE_FILES = feature_table(with_time_columns(f"({INGEST_ORDER_EXPORT})"))

MERGE_ORDER_FEED = f"""
    SELECT order_id, {format_each("{0}", FIELDS)}, 'history' AS origin
    FROM {HISTORY} ANTI JOIN order_feed USING (order_id)
    UNION ALL
    SELECT order_id, {format_each("{0}", FIELDS)},
        if(order_id IN (SELECT order_id FROM deliveries), 'updated', 'inserted')
    FROM {LATEST_MESSAGES}
"""

REFRESH_STORE_PROFILES = f"""
    SELECT *, coalesce(store_id IN (
        SELECT store_id FROM {LATEST_MESSAGES}
        UNION SELECT store_id FROM deliveries SEMI JOIN order_feed USING (order_id)
    ), false) AS touched
    FROM ({store_profiles(with_time_columns(f"({MERGE_ORDER_FEED})"))})
"""
