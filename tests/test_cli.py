"""End-to-end tests for the CLI commands."""

from __future__ import annotations

from itertools import groupby

import pytest

from mealclock import cli
from mealclock.plans.ensemble import ClusterEnsemble
from mealclock.plans.top_stores import FEATURES
from mealclock.queries import orders_sql
from mealclock.sources.stored_table import read_published_table
from mealclock.sources.versions import read_report
from tests import made_up
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def run(spark, made_up_dir, tmp_path):
    """Return a CLI runner that expands ``{data}`` (test tables) and ``{tmp}`` (temp directory)."""
    return lambda command_line: cli.main(
        command_line.format(data=made_up_dir, tmp=tmp_path).split(), spark
    )


@pytest.fixture
def csv_files(tmp_path):
    (tmp_path / "csv").mkdir()
    for file_name, lines in groupby(
        made_up.export_lines(), lambda line: line["file_name"]
    ):
        text = "".join(f"{line['line_text'] or ''}\n" for line in lines)
        (tmp_path / "csv" / file_name).write_text(text, encoding="utf-8")


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


@pytest.mark.usefixtures("csv_files")
def test_top_stores_reads_ingest_output(spark, run, tmp_path):
    run("ingest --csv {tmp}/csv --output {tmp}/loaded")
    run("top-stores --orders {tmp}/loaded/orders --output {tmp}/models")
    report = read_report(spark, f"{tmp_path}/models")
    assert list(report["linear_formula"]) == [*FEATURES, "intercept"]
    (test_metrics,) = (
        metrics for metrics in report["errors"] if metrics["split"] == "test"
    )
    predictions_df = read_published_table(spark, f"{tmp_path}/models/predictions")
    assert predictions_df.dropna().count() == test_metrics["n_orders"]


def test_reloaded_ensemble_reproduces_test_predictions(spark, run, tmp_path):
    run(
        "train-ensemble --orders {data}/deliveries.parquet --output {tmp}/fit --early-stopping "
        "--radius 9 --min-points 1 --max-distance 2.5 --segments 3 --test-share 0.5"
    )
    run(
        "route --model {tmp}/fit/model --new-orders {data}/deliveries.parquet --output {tmp}/new"
    )
    predictions_df = read_published_table(spark, f"{tmp_path}/fit/predictions")
    routed_df = read_published_table(spark, f"{tmp_path}/new").join(
        predictions_df, "order_id", "left_semi"
    )
    assert_same_rows(
        routed_df.toArrow(), predictions_df.select(routed_df.columns).toArrow()
    )

    report = read_report(spark, f"{tmp_path}/fit")
    model = ClusterEnsemble.load(spark, f"{tmp_path}/fit/model").booster.model
    assert report["n_trees"] == len(model.trees)
    assert len(report["first_tree"]) == 2 * len(model.trees[0].splits) + 1
    assert (
        sum(row["segment_size"] for row in report["segments"])
        == report["clusters"]["n_orders"]
    )

    assert (len(report["segments"]), report["clusters"]["n_noise"]) == (3, 0)
    assert predictions_df.count() == pytest.approx(
        report["clusters"]["n_orders"], rel=0.2
    )
    routes = predictions_df.selectExpr("distance < 2.5", "route").distinct().collect()
    assert sorted(routes) == [(False, "model"), (True, "cluster")]


def test_experiment_respects_options_and_best_model_scores_raw_orders(
    spark, run, tmp_path
):
    run(
        "experiment --orders {data}/deliveries.parquet --output {tmp} --name late --time-budget 0 "
        "--task classification --metric accuracy --learners logistic --test-share 0.5 --folds 2"
    )
    results_by_split = {
        row.part: row
        for row in read_published_table(spark, f"{tmp_path}/results").collect()
    }
    folds = [results_by_split.pop(f"fold_{index}") for index in range(2)]
    assert results_by_split.keys() == {"train", "test"}
    assert results_by_split["test"].n_orders == pytest.approx(
        sum(fold.n_orders for fold in folds), rel=0.2
    )
    report = read_report(spark, f"{tmp_path}/late")
    assert (report["metric"], len(report["leaderboard"])) == ("accuracy", 2)
    mean_metrics = read_report(spark, f"{tmp_path}/late/cross_validation")["mean"]
    assert mean_metrics["accuracy"] == pytest.approx(
        sum(fold.accuracy for fold in folds) / 2
    )

    run(
        "estimate --model {tmp}/late/model --new-orders {data}/new_orders.parquet --output {tmp}"
    )
    estimates_df = read_published_table(spark, str(tmp_path)).where("scored")
    assert (
        estimates_df.where("prediction BETWEEN 0 AND 1").count()
        == estimates_df.count()
        > 0
    )


def test_query_publishes_results_and_rejects_unknown_names(
    spark, run, made_up_dir, tmp_path
):
    run("query --name store_category_sets --data {data} --output {tmp}")
    published = read_published_table(spark, str(tmp_path)).toArrow()
    assert_same_rows(published, run_sql(made_up_dir, orders_sql.STORE_CATEGORY_SETS))
    with pytest.raises(SystemExit, match="store_prep_stats"):
        run("query --name no_such_query --data {data}")
