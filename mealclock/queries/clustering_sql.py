"""DuckDB reference SQL for :mod:`mealclock.queries.clustering`.

DBSCAN is implemented by brute force here, so these queries only suit small tables.
"""

from mealclock.queries.evaluation_sql import baselines
from mealclock.queries.orders_sql import COMPLETE_ORDERS
from mealclock.queries.shared_sql import NUMERICS, format_each, split

_DUMMIES = ("market_dummy", "category_dummy", "protocol_dummy")
_SCALED = format_each(
    """({0} - avg({0}) FILTER (split = 'train') OVER ())
        / coalesce(nullif(stddev_pop({0}) FILTER (split = 'train') OVER (), 0), 1) AS {0}""",
    NUMERICS,
)
_NUMERIC_SQUARED_DISTANCE = format_each(
    "(a.{0} - b.{0}) * (a.{0} - b.{0})", NUMERICS, " + "
)
_MISMATCHES = format_each("(a.{0} <> b.{0})::INT", _DUMMIES, " + ")

_MATRIX = f"""(
    SELECT order_id, store_id, split, duration, {_SCALED},
        'market_id__' || market_id AS market_dummy,
        'store_primary_category__' || store_primary_category AS category_dummy,
        'order_protocol__' || order_protocol AS protocol_dummy
    FROM (SELECT *, {split()} AS split FROM ({COMPLETE_ORDERS}))
)"""

# Euclidean distance from order ``a`` to centroid ``b``, over numeric and dummy features.
_CENTROID_DISTANCE = f"""sqrt(
    {_NUMERIC_SQUARED_DISTANCE}
    + (b.dummy_squares + {format_each("1 - 2 * coalesce(b.shares[a.{0}], 0)", _DUMMIES, " + ")})
)"""


def _clustering_ctes(radius: float) -> str:
    """Build the ``clustered`` and ``centroids`` CTEs. ``radius`` must be below 2.

    Neighbours then differ in at most one categorical feature, so they share a market or category.
    """
    return f"""
        WITH RECURSIVE matrix AS MATERIALIZED {_MATRIX},
        train AS MATERIALIZED (SELECT * FROM matrix WHERE split = 'train'),
        pairs AS MATERIALIZED (
            SELECT a.order_id AS one, b.order_id AS other
            FROM train AS a JOIN train AS b ON a.market_dummy = b.market_dummy
            WHERE {_NUMERIC_SQUARED_DISTANCE} + 2 * ({_MISMATCHES}) <= {radius} * {radius}
            UNION
            SELECT a.order_id, b.order_id
            FROM train AS a JOIN train AS b ON a.category_dummy = b.category_dummy
            WHERE {_NUMERIC_SQUARED_DISTANCE} + 2 * ({_MISMATCHES}) <= {radius} * {radius}
        ),
        cores AS MATERIALIZED (SELECT one FROM pairs GROUP BY one HAVING count(*) >= 5),
        links AS MATERIALIZED (
            SELECT * FROM pairs WHERE one IN (FROM cores) AND other IN (FROM cores)
        ),
        reached (seed, core) AS (
            SELECT one, one FROM links GROUP BY one HAVING min(other) = one
            UNION
            SELECT seed, other FROM reached JOIN links ON core = one
        ),
        names AS (SELECT core, min(seed) AS cluster_id FROM reached GROUP BY core),
        members AS (
            SELECT one AS order_id, min(cluster_id) AS found, bool_or(one = other) AS is_core
            FROM pairs JOIN names ON other = core GROUP BY one
        ),
        clustered AS MATERIALIZED (
            SELECT *, coalesce(found, -1) AS cluster_id,
                CASE WHEN is_core THEN 'core' WHEN NOT is_core THEN 'border' ELSE 'noise' END
                    AS role,
                avg(duration) OVER (PARTITION BY found) AS cluster_mean
            FROM train LEFT JOIN members USING (order_id)
        ),
        dummy_shares AS (
            SELECT cluster_id, map(list(dummy), list(share)) AS shares,
                sum(share * share) AS dummy_squares
            FROM (
                SELECT cluster_id, dummy,
                    3 * count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS share
                FROM (SELECT cluster_id, unnest([{format_each("{0}", _DUMMIES)}]) AS dummy FROM clustered)
                GROUP BY cluster_id, dummy
            )
            GROUP BY cluster_id
        ),
        centroids AS (
            SELECT * FROM (
                SELECT cluster_id, count(*) AS n_orders, avg(duration) AS mean_duration,
                    {format_each("avg({0}) AS {0}", NUMERICS)}
                FROM clustered GROUP BY cluster_id
            ) JOIN dummy_shares USING (cluster_id)
        )
    """


_N_CLUSTERS = "count(DISTINCT found) AS n_clusters"
_CLUSTER_RMSE = "sqrt(avg(pow(duration - cluster_mean, 2))) AS rmse"

ENSEMBLE_MATRIX = f"""
    SELECT * EXCLUDE (store_id),
        (10 + {format_each("count(DISTINCT {0}) OVER ()", _DUMMIES, " + ")})::INT AS n_features
    FROM {_MATRIX}
"""

DBSCAN_CLUSTERS = (
    f"{_clustering_ctes(1.7)} SELECT order_id, cluster_id, role FROM clustered"
)

DBSCAN_SUMMARY = f"""
    {_clustering_ctes(1.7)}
    SELECT count(*) AS n_orders, {_N_CLUSTERS}, count(*) - count(found) AS n_noise, {_CLUSTER_RMSE}
    FROM clustered
"""

DBSCAN_RADIUS_SWEEP = " UNION ALL ".join(f"""(
        {_clustering_ctes(tenths / 10)}
        SELECT {tenths} AS radius_tenths, {_N_CLUSTERS},
            {format_each("count(*) FILTER (role = '{0}') AS n_{0}", ("core", "border", "noise"))},
            {_CLUSTER_RMSE}
        FROM clustered
    )""" for tenths in (13, 15, 17, 19))

CLUSTER_PROFILES = f"""
    {_clustering_ctes(1.7)}
    SELECT * EXCLUDE (shares, dummy_squares),
        sqrt({format_each("{0} * {0}", NUMERICS, " + ")} + dummy_squares) AS centroid_norm
    FROM centroids
"""

ATTACH_CLUSTER_MEANS = f"""
    {_clustering_ctes(1.7)}
    SELECT order_id, duration, cluster_id, cluster_mean, {_CENTROID_DISTANCE} AS distance
    FROM clustered AS a JOIN centroids AS b USING (cluster_id)
"""

_BASELINE_OPTIONS = f"""
    {_clustering_ctes(1.7)},
    distances AS (
        SELECT order_id, store_id, duration, cluster_id, mean_duration, {_CENTROID_DISTANCE} AS distance
        FROM matrix AS a LEFT JOIN centroids AS b ON cluster_id <> -1
        WHERE split = 'test'
    ),
    choices AS (
        SELECT *, coalesce(baseline, (SELECT avg(duration) FROM train)) AS fallback
        FROM distances LEFT JOIN {baselines("train")} USING (store_id)
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY distance, cluster_id) = 1
    )
"""

ENSEMBLE_WITH_BASELINE = f"""
    {_BASELINE_OPTIONS}
    SELECT order_id, duration, cluster_id, distance,
        CASE WHEN distance < 4 THEN 'cluster' WHEN baseline IS NULL THEN 'overall' ELSE 'store' END
            AS route,
        if(distance < 4, mean_duration, fallback) AS prediction
    FROM choices
"""

ENSEMBLE_DISTANCE_SWEEP = f"""
    {_BASELINE_OPTIONS},
    tried AS (
        SELECT *, duration - if(distance < max_distance, mean_duration, fallback) AS residual
        FROM (SELECT unnest(range(7))::INT AS max_distance) LEFT JOIN choices ON true
    )
    SELECT max_distance, count(order_id) AS n_orders,
        count(*) FILTER (distance < max_distance) AS n_by_cluster,
        sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae
    FROM tried GROUP BY max_distance
"""
