"""Queries with no exact reference result, validated by invariants, brute force and test metrics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from mealclock.queries import (
    clustering,
    clustering_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    models,
    orders,
    orders_sql,
    profiles,
    profiles_sql,
    streams,
    streams_sql,
)
from mealclock.queries.shared_sql import HISTORY, NEW_ORDERS, NUMERICS
from tests.compare import brute_force_dbscan, rmse, run_sql, running

DUMMIES = ["market_dummy", "category_dummy", "protocol_dummy"]
TOP_STORE_FEATURES = [
    "order_protocol",
    "total_items",
    "subtotal",
    "num_distinct_items",
    "total_outstanding_orders",
]


def parametrize_results(*queries):
    """Run the test once per query, with that query's rows as ``result``."""
    return pytest.mark.parametrize(
        "result", queries, indirect=True, ids=lambda q: q.__name__
    )


@pytest.fixture(scope="module")
def started(request, spark, made_up_dir):
    tests = (item for item in request.session.items if item.module is request.module)
    selected_queries = [test.callspec.params["result"] for test in tests]
    with running(spark, made_up_dir, dict.fromkeys(selected_queries)) as futures:
        yield futures


@pytest.fixture
def result(request, started):
    return index_by_order_id(started[request.param].result())


@pytest.fixture(scope="module")
def sql(made_up_dir):
    return lambda statement: index_by_order_id(run_sql(made_up_dir, statement))


@pytest.fixture(scope="module")
def matrix(sql):
    """Return the ensemble matrix with its categorical columns one-hot encoded."""
    return pd.get_dummies(
        sql(clustering_sql.ENSEMBLE_MATRIX),
        prefix="",
        prefix_sep="",
        columns=DUMMIES,
        dtype=float,
    )


@pytest.fixture(scope="module")
def feature_table(sql):
    """Return the one-hot encoded feature table with ``split`` and the label as ``duration``."""
    table = sql(features_sql.BUILD_FEATURE_TABLE)
    dummies = (
        pd.get_dummies(table.pop("active_dummies").explode()).groupby(level=0).max()
    )
    dummy_names = sql(features_sql.ONE_HOT_VOCABULARY)["dummy_name"]
    dummies = dummies.reindex(columns=dummy_names, fill_value=0)
    wide_df = (
        table.join(dummies)
        .astype(float)
        .join(sql(orders_sql.TRAIN_TEST_SPLIT)["split"])
    )
    return wide_df.rename(columns={"actual_total_delivery_duration": "duration"})


@pytest.fixture(scope="module")
def top_store_rows(sql):
    """Return the top stores' complete orders with NumPy least-squares predictions as ``linear``."""
    rows = sql(f"FROM {HISTORY}").loc[sql(orders_sql.TOP_STORE_ORDERS).index]
    rows = rows[[*TOP_STORE_FEATURES, "duration"]].dropna()
    rows = rows.assign(
        intercept=1.0, split=sql(orders_sql.TRAIN_TEST_SPLIT)["split_30"]
    )
    terms = [*TOP_STORE_FEATURES, "intercept"]
    coefficients = np.linalg.lstsq(train(rows)[terms], train(rows)["duration"])[0]
    return rows.assign(linear=rows[terms] @ coefficients)


def index_by_order_id(table):
    rows = table.to_pandas()
    if "order_id" not in rows:
        return rows
    return rows.set_index("order_id", verify_integrity=True).sort_index()


def train(rows):
    return rows[rows["split"] == "train"]


def held_out(rows):
    return rows[rows["split"] == "test"]


def select_features(rows):
    return rows.drop(columns=["split", "duration", "n_features"], errors="ignore")


def relative_mae(actual, predicted, train_df):
    mean = train_df["duration"].mean()
    return (actual - predicted).abs().mean() / (actual - mean).abs().mean()


def assert_near_median(values, estimate):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).mean() <= 0.51 and (values > estimate).mean() <= 0.51


@parametrize_results(profiles.approx_category_prep_stats)
def test_approx_category_prep_stats(result, sql):
    inliers_df = sql(f"FROM {profiles_sql.CATEGORY_PREP_ZSCORES} WHERE kept")
    groups = inliers_df.groupby("clean_store_primary_category")["prep"]
    assert len(result) == len(groups)
    for category, *moments, median in result.itertuples(index=False):
        values = groups.get_group(category)
        assert moments == pytest.approx([len(values), values.mean(), values.std()])
        assert_near_median(values, median)


@parametrize_results(profiles.approx_store_prep_medians)
def test_approx_store_prep_medians(result, sql):
    valid_df = sql(f"FROM {profiles_sql.usable_prep(HISTORY)}")
    groups = valid_df.groupby(["store_id", "created_day_of_week"])["prep"]
    assert len(result) == len(groups)
    for *key, n_orders, median in result.itertuples(index=False):
        assert n_orders == len(groups.get_group(tuple(key)))
        assert_near_median(groups.get_group(tuple(key)), median)


@parametrize_results(orders.approx_top_stores)
def test_approx_top_stores(result, sql):
    exact = sql(orders_sql.TOP_STORE_ORDERS)[["store_rank", "store_id", "store_orders"]]
    assert sorted(result.to_numpy().tolist()) == sorted(
        exact.drop_duplicates().to_numpy().tolist()
    )


@parametrize_results(orders.approx_distinct_stores)
def test_approx_distinct_stores(result, sql):
    history = sql("FROM deliveries")
    exact = history.groupby("market_id")["store_id"].agg(["size", "nunique"])
    exact["everywhere"] = history["store_id"].nunique()
    np.testing.assert_array_equal(result.set_index("market_id").sort_index(), exact)


@parametrize_results(evaluation.approx_roc_auc)
def test_approx_roc_auc(result, sql):
    exact = sql(evaluation_sql.CLASSIFICATION_REPORT)
    merged_df = result.merge(exact)
    assert len(merged_df) == len(exact) == len(result)
    np.testing.assert_allclose(
        merged_df["approx_auc"], merged_df["roc_auc"], atol=0.003
    )


@parametrize_results(features.pca_explained_variance, features.pca_project)
def test_pca_matches_numpy_svd(result, feature_table):
    x_train = select_features(train(feature_table))
    scaled = (select_features(feature_table) - x_train.mean()) / x_train.std(
        ddof=0
    ).replace(0, 1)
    _, singular_values, components = np.linalg.svd(
        scaled.loc[x_train.index], full_matrices=False
    )
    cumulative_ratios = np.cumsum(singular_values**2) / np.sum(singular_values**2)
    k = np.sum(cumulative_ratios <= 0.9)
    if "scores" in result:
        expected = scaled.to_numpy() @ components[:k].T
        np.testing.assert_allclose(
            np.abs(np.stack(result["scores"])), np.abs(expected), atol=1e-6
        )
        np.testing.assert_allclose(
            result["score_norm"], np.linalg.norm(expected, axis=1)
        )
    else:
        np.testing.assert_allclose(
            result.sort_values("component")["cumulative_share"], cumulative_ratios
        )
        assert result.iloc[0, 2:].tolist() == [k, k / len(cumulative_ratios), k + 1]


@parametrize_results(models.linear_coefficients)
def test_linear_coefficients_reproduce_least_squares_predictions(
    result, top_store_rows
):
    predicted = top_store_rows[result["term"]] @ result["coefficient"].to_numpy()
    np.testing.assert_allclose(predicted, top_store_rows["linear"])


@parametrize_results(models.decision_tree)
def test_tree_predictions_are_training_label_means(result, top_store_rows):
    assert result[["split", "duration"]].equals(top_store_rows[["split", "duration"]])
    leaf_means = train(result).groupby("prediction")["duration"].mean()
    np.testing.assert_allclose(leaf_means.index, leaf_means)
    assert set(result["prediction"]) == set(leaf_means.index)


@parametrize_results(models.top_store_models)
def test_top_store_model_metrics(result, top_store_rows):
    for row in result.itertuples():
        split_df = top_store_rows[top_store_rows["split"] == row.split]
        linear_rmse = rmse(split_df["duration"], split_df["linear"])
        r2 = 1 - linear_rmse**2 / split_df["duration"].var(ddof=0)
        assert row[2:5] == pytest.approx((len(split_df), r2, linear_rmse))
        assert row.tree_mae <= row.tree_rmse == pytest.approx(row.tree_mse**0.5)
    assert train(result).eval("tree_rmse < linear_rmse").all()


@parametrize_results(models.boosted_trees)
def test_boosted_trees_beat_mean_baseline(result, matrix):
    assert result[["split", "duration"]].equals(matrix[["split", "duration"]])
    test_df = held_out(result)
    assert relative_mae(test_df["duration"], test_df["prediction"], train(result)) < 0.7


@parametrize_results(models.gamma_boosted_trees, models.auto_regression)
def test_feature_table_models_beat_mean_baseline(result, feature_table):
    assert result[["split", "duration"]].equals(feature_table[["split", "duration"]])
    test_df = held_out(result)
    assert relative_mae(test_df["duration"], test_df["prediction"], train(result)) < 0.7
    assert train(result).eval("duration / prediction").mean() == pytest.approx(
        1, abs=0.05
    )


@parametrize_results(models.boosted_early_stopping)
def test_learning_curve(result, matrix):
    (best,) = result[result["is_best"]].itertuples()
    assert best.Index == result["validation_rmse"].idxmin()
    assert result["boost_round"].tolist() == list(
        range(1, min(100, best.boost_round + 10) + 1)
    )
    assert best.test_rmse < 0.7 * held_out(matrix)["duration"].std(ddof=0)


@parametrize_results(models.split_importances)
def test_split_importances(result, matrix):
    n_train = len(train(matrix))
    assert set(result["feature"]) <= set(select_features(matrix).columns)
    assert 100 <= result["weight"].sum() <= 1500
    assert 80 * n_train <= result["total_cover"].sum() <= 400 * n_train
    assert (result["gain"] > 0.25).all() and result["cover"].between(2, n_train).all()


@parametrize_results(models.tree_nodes)
def test_first_tree_node_stats_match_training_data(result, matrix):
    rows_by_node = {1: train(matrix)}
    for node in result.sort_values("node_id").itertuples():
        rows = rows_by_node.pop(node.node_id)
        assert (node.n_orders, node.depth) == (len(rows), node.node_id.bit_length() - 1)
        assert node.mean_duration == pytest.approx(rows["duration"].mean())
        if not node.is_leaf:
            is_left = rows[node.feature] <= node.threshold
            rows_by_node |= {
                2 * node.node_id: rows[is_left],
                2 * node.node_id + 1: rows[~is_left],
            }
    assert not rows_by_node and 1 <= result["depth"].max() <= 4


@parametrize_results(models.auto_classification)
def test_late_orders_get_higher_probabilities(result, feature_table):
    assert result["is_late"].equals(feature_table["duration"] > 3600)
    assert result["predicted_late"].equals(result["probability"] > 0.5)
    probs = held_out(result).groupby("is_late")["probability"]
    late_probs = probs.get_group(True).to_numpy()
    on_time_probs = probs.get_group(False).to_numpy()
    assert (late_probs[:, None] > on_time_probs).mean() > 0.85


@parametrize_results(models.feature_importances)
def test_feature_ranking(result, feature_table):
    ranked = result.sort_values(["importance", "feature"], ascending=[False, True])
    assert sorted(result["feature"]) == sorted(select_features(feature_table).columns)
    assert ranked["importance_rank"].tolist() == list(range(1, len(result) + 1))
    assert result["in_top_ten"].equals(result["importance_rank"] <= 10)
    assert result["selected"].equals(result["importance_rank"] <= 97)
    assert result["importance"].sum() == pytest.approx(1)
    is_constant = select_features(train(feature_table)).nunique() == 1
    assert (
        result.set_index("feature")["importance"][is_constant].tolist()
        == [0] * is_constant.sum()
    )


@parametrize_results(models.compare_feature_sets)
def test_feature_sets_are_compared_on_same_split(result, feature_table, sql):
    residuals = sql(evaluation_sql.STORE_MEAN_BASELINE)["residual"]
    assert len(result) == 6 and set(result["feature_set"]) == {"pca", "all", "top"}
    for row in result.itertuples():
        split_df = feature_table[feature_table["split"] == row.split]
        assert row.n_orders == len(split_df)
        assert row.label_std == pytest.approx(split_df["duration"].std(ddof=0))
        assert row.baseline_rmse == pytest.approx(
            rmse(residuals.reindex(split_df.index), 0)
        )
        assert row.mae <= row.rmse < min(row.label_std, row.baseline_rmse)


@parametrize_results(models.cross_validate, models.cross_validate_classifier)
def test_cross_validation_holds_out_each_fold(result, feature_table, sql):
    durations = train(feature_table)["duration"].groupby(
        sql(orders_sql.KFOLD_ASSIGN)["fold"]
    )
    assert result["n_held_out"].tolist() == durations.size().tolist()
    assert set(result.eval("n_fit + n_held_out")) == {len(train(feature_table))}
    if "rmse" in result:
        np.testing.assert_allclose(result["label_std"], durations.std(ddof=0))
        np.testing.assert_allclose(result["mean_rmse"], result["rmse"].mean())
        assert result.eval("rmse < 0.7 * label_std").all()
    else:
        assert (
            result["mean_accuracy"][0]
            > (train(feature_table)["duration"] <= 3600).mean()
        )


@parametrize_results(models.profile_leakage_gap)
def test_leaky_and_leak_free_variants_use_same_orders(result, feature_table, sql):
    common_ids = feature_table.index.intersection(
        sql(features_sql.LEAK_FREE_FEATURE_TABLE).index
    )
    sizes = feature_table.loc[common_ids, "split"].value_counts()
    assert (
        len(result) == 4
        and result["n_orders"].tolist() == sizes[result["split"]].tolist()
    )
    assert result.eval("mae <= rmse < label_std").all()


@parametrize_results(models.score_new_orders, streams.stream_score_orders)
def test_new_order_predictions_beat_mean_baseline(result, matrix, sql):
    assert result.index.equals(sql(f"FROM {NEW_ORDERS}").index)
    assert result["scored"].equals(result["prediction"].notna())
    assert 0.8 < result["scored"].mean() < 1
    labelled_df = result.join(
        sql(streams_sql.STREAM_LATEST_ORDERS)["duration"]
    ).dropna()
    assert (
        relative_mae(labelled_df["duration"], labelled_df["prediction"], train(matrix))
        < 0.7
    )


@parametrize_results(models.score_new_orders, models.score_with_all_winners)
def test_scored_orders_match_orders_with_features(result, sql):
    assert result.index[result["scored"]].equals(
        sql(features_sql.NEW_ORDER_FEATURES).index
    )


@parametrize_results(models.score_with_all_winners)
def test_all_best_models_generalise_to_new_orders(result, matrix, sql):
    assert (
        result.drop(columns="scored")
        .notna()
        .eq(result["scored"], axis=0)
        .all(axis=None)
    )
    labelled_df = result.join(
        sql(streams_sql.STREAM_LATEST_ORDERS)["duration"]
    ).dropna()
    for column in ("pca_prediction", "all_prediction", "top_prediction"):
        assert (
            relative_mae(labelled_df["duration"], labelled_df[column], train(matrix))
            < 0.9
        )
    assert (
        labelled_df["predicted_late"] == (labelled_df["late_probability"] > 0.5)
    ).all()
    probs = labelled_df["late_probability"].to_numpy()
    is_late = labelled_df["duration"] > 3600
    assert (probs[is_late][:, None] > probs[~is_late]).mean() > 0.8


@parametrize_results(models.run_model_experiments)
def test_each_experiment_has_its_own_holdout_folds_and_metrics(result, feature_table):
    duration_run, lateness_run = (
        rows.set_index("part") for _, rows in result.groupby("run_name")
    )
    sizes = duration_run["n_orders"]
    folds = ["fold_0", "fold_1", "fold_2"]
    assert sizes[folds].sum() == sizes["train"] == len(feature_table) - sizes["test"]
    assert sizes["test"] / len(feature_table) == pytest.approx(0.33, abs=0.04)
    assert duration_run["learner"].unique().tolist() in (["gamma"], ["squared_limited"])
    assert (
        duration_run.eval("mae <= rmse < label_std").all()
        and duration_run["roc_auc"].isna().all()
    )
    by_split = feature_table.groupby("split")["duration"]
    assert lateness_run["n_orders"].to_dict() == by_split.size().to_dict()
    assert lateness_run["label_std"].to_dict() == pytest.approx(
        by_split.std(ddof=0).to_dict()
    )
    assert (lateness_run["roc_auc"] > 0.85).all()
    assert lateness_run[["learner", "rmse"]].isna().all(axis=None)


@parametrize_results(clustering.tune_cluster_ensemble)
def test_ensemble_is_tuned_on_first_fold(result, matrix, sql):
    is_first_fold = sql(orders_sql.KFOLD_ASSIGN)["fold"].loc[train(matrix).index] == 0
    train_df = train(matrix)[~is_first_fold]
    val_df = train(matrix)[is_first_fold]
    for (radius_tenths, min_points), rows in result.groupby(
        ["radius_tenths", "min_points"]
    ):
        labels = brute_force_dbscan(
            select_features(train_df).to_numpy(), radius_tenths / 10, min_points
        )
        means = (
            train_df.groupby([label for label, _ in labels])
            .mean(numeric_only=True)
            .drop(-1)
        )
        diffs = (
            select_features(val_df).to_numpy()[:, None]
            - select_features(means).to_numpy()
        )
        distances = np.linalg.norm(diffs, axis=2)
        residuals = (
            val_df["duration"] - means["duration"].to_numpy()[distances.argmin(axis=1)]
        )
        for row in rows.itertuples():
            cluster_residuals = residuals[distances.min(axis=1) < row.max_distance]
            expected = (len(means), len(cluster_residuals), rmse(cluster_residuals, 0))
            assert row[4:7] == pytest.approx(expected, nan_ok=True)
    assert result[result["n_by_cluster"] == 0]["validation_rmse"].nunique() == 1
    ranked = result.sort_values(
        ["validation_rmse", "max_distance", "radius_tenths", "min_points"]
    )
    assert ranked["is_best"].tolist() == [True] + [False] * 55
    assert ranked["is_best"].equals(ranked["test_rmse"].notna())
    assert ranked["test_rmse"].iloc[0] < held_out(matrix)["duration"].std(ddof=0)


@parametrize_results(clustering.kmeans_segments, clustering.dbscan_with_segments)
def test_orders_are_assigned_to_nearest_segment_centroid(result, matrix):
    points = select_features(train(matrix))
    centroids = points.groupby(result["segment"]).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == result["segment"]).mean() >= 0.95
    assert squared_distances.min(axis=1).mean() <= 0.75 * points.var(ddof=0).sum()


@parametrize_results(clustering.kmeans_segments)
def test_segment_size_matches_order_count(result):
    assert result["segment_size"].equals(
        result.groupby("segment")["segment"].transform("size")
    )


@parametrize_results(clustering.dbscan_with_segments)
def test_dbscan_with_segments_matches_brute_force(result, matrix):
    points = select_features(train(matrix)).join(result["segment"]).to_numpy()
    actual = list(
        zip(result.index.get_indexer(result["cluster_id"]), result["role"], strict=True)
    )
    assert actual == brute_force_dbscan(points, 1.7, 5)
    means = result.groupby("cluster_id")["duration"].transform("mean")
    np.testing.assert_allclose(result["cluster_mean"], means)


@parametrize_results(clustering.approx_dbscan_clusters)
def test_approx_dbscan_is_exact_when_blocks_fit_in_one_tile(result, sql):
    assert result["cluster_id"].equals(
        sql(clustering_sql.DBSCAN_CLUSTERS)["cluster_id"]
    )


@parametrize_results(
    clustering.cluster_ensemble_fixed_rounds, clustering.cluster_ensemble_early_stopping
)
def test_ensemble_routes_by_centroid_distance(result, matrix, sql):
    expected = sql(clustering_sql.ENSEMBLE_WITH_BASELINE)
    is_near_cluster = expected["route"] == "cluster"
    assert result["cluster_id"].equals(expected["cluster_id"])
    assert (
        result["route"].tolist()
        == np.where(is_near_cluster, "cluster", "model").tolist()
    )
    np.testing.assert_allclose(result["distance"], expected["distance"])
    expected_predictions = expected["prediction"].where(
        is_near_cluster, result["model_prediction"]
    )
    np.testing.assert_allclose(result["prediction"], expected_predictions)
    assert (
        relative_mae(result["duration"], result["model_prediction"], train(matrix))
        < 0.7
    )


@parametrize_results(clustering.route_new_orders)
def test_new_orders_are_routed_using_training_centroids(result, matrix, sql):
    categories = sql(orders_sql.STORE_CATEGORY_SETS).set_index("store_id")[
        "modal_category"
    ]
    new_df = sql(f"FROM {NEW_ORDERS}")
    new_df["store_primary_category"] = new_df["store_id"].map(categories)
    new_df = new_df[
        ["market_id", "store_primary_category", "order_protocol", *NUMERICS]
    ].dropna()
    unscored = result.drop(new_df.index)
    assert set(unscored.pop("route")) == {"unscored"} and unscored.isna().all(axis=None)

    history = sql(orders_sql.COMPLETE_ORDERS).loc[train(matrix).index, list(NUMERICS)]
    new_df[list(NUMERICS)] = (new_df[list(NUMERICS)] - history.mean()) / history.std(
        ddof=0
    )
    typed_df = new_df.astype({"market_id": int, "order_protocol": int})
    points = pd.get_dummies(
        typed_df, prefix_sep="__", columns=typed_df.columns[:3], dtype=float
    )
    points = points.reindex(columns=select_features(matrix).columns, fill_value=0.0)
    cluster_ids = sql(clustering_sql.DBSCAN_CLUSTERS)["cluster_id"]
    centroids = select_features(train(matrix)).groupby(cluster_ids).mean().drop(-1)
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    routed = result.loc[new_df.index]
    np.testing.assert_allclose(routed["distance"], distances.min(axis=1))
    assert (
        routed["cluster_id"].tolist()
        == centroids.index[distances.argmin(axis=1)].tolist()
    )
    assert (routed["prediction"] == routed["cluster_mean"]).equals(
        routed["distance"] < 4
    )


@parametrize_results(models.search_custom_learners)
def test_custom_learners_are_ranked_on_first_fold(result, feature_table, sql):
    folds = sql(orders_sql.KFOLD_ASSIGN)["fold"].reindex(feature_table.index)
    splits = folds.map({0: "validation", **dict.fromkeys(range(1, 5), "fit")}).fillna(
        "test"
    )
    assert result["part"].equals(splits)
    train_df, test_df, val_df = (rows for _, rows in result.groupby("part"))
    learners = ["cautious", "gamma", "linear", "squared", "squared_limited"]
    val_rmses = [
        rmse(val_df["duration"], val_df[f"{name}_prediction"]) for name in learners
    ]
    assert set(result["learner"]) == {learners[np.argmin(val_rmses)]}
    assert np.isfinite(result.filter(like="prediction")).all(axis=None)
    assert (
        train_df["duration"] / train_df["linear_prediction"]
    ).mean() == pytest.approx(1, abs=0.01)
    assert train_df["cautious_prediction"].mean() > train_df["duration"].mean()
    baseline_error = (
        (test_df["duration"] - result.query("part != 'test'")["duration"].mean())
        .abs()
        .median()
    )
    assert (
        test_df.filter(like="prediction")
        .sub(test_df["duration"], axis=0)
        .abs()
        .median()
        .max()
        < baseline_error
    )


@parametrize_results(clustering.backtest_weekly_retraining)
def test_backtest_trains_on_first_week_and_predicts_second(result, matrix, sql):
    history = sql(f"FROM {HISTORY}")
    week_start = pd.Timestamp("2024-03-11")
    week_df = history[history["created_at"] >= week_start]
    assert set(result["week_start"]) == {week_start.date()}
    assert result["duration"].equals(week_df["duration"])
    required_inputs = week_df[[*NUMERICS, "market_id", "order_protocol", "store_id"]]
    assert (result["route"] == "unscored").equals(required_inputs.isna().any(axis=1))
    scored = result.query("route != 'unscored' and duration < 86400")
    is_near_cluster = result["distance"] < 4
    assert (result["route"] == "cluster").equals(is_near_cluster)
    expected_predictions = result["cluster_mean"].where(
        is_near_cluster, result["model_prediction"]
    )
    assert result["prediction"].equals(expected_predictions)
    assert set(scored["cluster_id"]).isdisjoint(week_df.index)
    baseline_errors = (
        scored["duration"]
        - matrix["duration"].drop(week_df.index, errors="ignore").mean()
    ).abs()
    assert (
        scored["duration"] - scored["model_prediction"]
    ).abs().mean() < 0.92 * baseline_errors.mean()
