"""DuckDB reference SQL for :mod:`mealclock.queries.evaluation`."""

from mealclock.queries.orders_sql import KFOLD_ASSIGN
from mealclock.queries.shared_sql import HISTORY, nullify_non_finite, with_z_scores

_DURATIONS = f"""(
    SELECT order_id, store_id, duration FROM {HISTORY}
    WHERE store_id IS NOT NULL AND duration IS NOT NULL
)"""
_NUMERIC_COLUMNS = (
    "actual_seconds",
    "predicted_seconds",
    "predicted_scaled",
    "late_probability",
)
_LOG = f"(SELECT DISTINCT {nullify_non_finite(_NUMERIC_COLUMNS)} FROM prediction_log)"


def baselines(durations: str = _DURATIONS, keys: str = "store_id") -> str:
    """Build a subquery for the trimmed mean duration, grouped by ``keys`` (store by default)."""
    return f"""(
        SELECT {keys}, avg(duration) AS baseline
        FROM {with_z_scores(durations, keys, "duration")} WHERE kept GROUP BY {keys}
    )"""


STORE_MEAN_BASELINE = f"""
    SELECT order_id, store_id, duration, baseline AS prediction, duration - baseline AS residual
    FROM {_DURATIONS} JOIN {baselines()} USING (store_id)
"""

BASELINE_ERRORS = f"""
    SELECT count(DISTINCT store_id) AS n_stores, count(*) AS n_orders,
        avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse
    FROM ({STORE_MEAN_BASELINE})
"""

CROSS_VALIDATE_BASELINE = f"""
    WITH dealt AS (SELECT * FROM {_DURATIONS} JOIN ({KFOLD_ASSIGN}) USING (order_id)),
    folds AS (SELECT unnest(range(5))::INT AS fold),
    others AS (
        SELECT folds.fold, store_id, duration FROM folds JOIN dealt ON folds.fold <> dealt.fold
    ),
    errors AS (
        SELECT fold, count(order_id) AS n_orders, count(baseline) AS n_scored,
            sqrt(avg(pow(duration - baseline, 2))) AS rmse
        FROM folds
        LEFT JOIN dealt USING (fold)
        LEFT JOIN {baselines("others", "fold, store_id")} USING (fold, store_id)
        GROUP BY fold
    )
    SELECT *, avg(rmse) OVER () AS mean_rmse FROM errors
"""

REGRESSION_REPORT = f"""
    SELECT model_name, data_split, count(*) AS n_examples,
        avg(pow(actual_seconds - predicted_seconds, 2)) AS mse, sqrt(mse) AS rmse,
        avg(abs(actual_seconds - predicted_seconds)) AS mae,
        1 - mse / nullif(var_pop(actual_seconds), 0) AS r2,
        rmse / nullif(stddev_pop(actual_seconds), 0) AS rmse_to_std
    FROM {_LOG} WHERE actual_seconds IS NOT NULL AND predicted_seconds IS NOT NULL
    GROUP BY model_name, data_split
"""

CLASSIFICATION_REPORT = f"""
    WITH ranked AS (
        SELECT *, actual_seconds > 3600 AS late,
            rank() OVER (PARTITION BY model_name, data_split ORDER BY late_probability)
                + (count(*) OVER (PARTITION BY model_name, data_split, late_probability) - 1) / 2
                AS mid_rank
        FROM {_LOG} WHERE actual_seconds IS NOT NULL AND late_probability IS NOT NULL
    )
    SELECT model_name, data_split, count(*) AS n_examples, count(*) FILTER (late) AS n_late,
        avg(((late_probability > 0.5) = late)::INT) AS accuracy,
        (sum(mid_rank) FILTER (late) - n_late * (n_late + 1) / 2)
            / nullif(n_late * (n_examples - n_late), 0) AS roc_auc
    FROM ranked GROUP BY model_name, data_split
"""

CV_SUMMARY = f"""
    WITH held_out AS (
        SELECT * FROM {_LOG}
        WHERE data_split = 'cv' AND cv_fold IS NOT NULL AND actual_seconds IS NOT NULL
    ),
    scores AS (
        SELECT model_name, 'rmse' AS metric, cv_fold, count(*) AS n_examples,
            sqrt(avg(pow(actual_seconds - predicted_seconds, 2))) AS score
        FROM held_out WHERE predicted_seconds IS NOT NULL GROUP BY model_name, cv_fold
        UNION ALL
        SELECT model_name, 'accuracy', cv_fold, count(*),
            avg(((late_probability > 0.5) = (actual_seconds > 3600))::INT)
        FROM held_out WHERE late_probability IS NOT NULL GROUP BY model_name, cv_fold
    )
    SELECT *, count(*) OVER folds AS n_folds, avg(score) OVER folds AS mean_score
    FROM scores WINDOW folds AS (PARTITION BY model_name, metric)
"""

UNSCALE_PREDICTIONS = f"""
    WITH scales AS (
        SELECT model_name, avg(actual_seconds) AS centre,
            coalesce(nullif(stddev_pop(actual_seconds), 0), 1) AS deviation
        FROM {_LOG} WHERE data_split = 'train' AND actual_seconds IS NOT NULL GROUP BY model_name
    ),
    unscaled AS (
        SELECT *, predicted_scaled * deviation + centre AS unscaled_seconds
        FROM {_LOG} JOIN scales USING (model_name) WHERE predicted_scaled IS NOT NULL
    )
    SELECT prediction_id, model_name, data_split, unscaled_seconds,
        sqrt(avg(pow(unscaled_seconds - actual_seconds, 2))
            OVER (PARTITION BY model_name, data_split)) AS split_rmse
    FROM unscaled
"""

MODELS_AGAINST_BASELINE = f"""
    SELECT model_name, market_id, count(*) AS n_examples,
        sqrt(avg(pow(actual_seconds - predicted_seconds, 2))) AS model_rmse,
        avg(abs(actual_seconds - predicted_seconds)) AS model_mae,
        sqrt(avg(pow(actual_seconds - baseline, 2))) AS baseline_rmse,
        avg(abs(actual_seconds - baseline)) AS baseline_mae,
        model_rmse < baseline_rmse AS beats_baseline
    FROM {_LOG} JOIN {baselines()} USING (store_id)
    WHERE data_split = 'test' AND market_id IS NOT NULL
        AND actual_seconds IS NOT NULL AND predicted_seconds IS NOT NULL
    GROUP BY model_name, market_id
"""
