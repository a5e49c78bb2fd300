"""Command-line interface with one subcommand per job.

Each subcommand is a function that takes the Spark session followed by its options. The function's
name, docstring and parameters become the subcommand's name, help text and flags.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mealclock import schema
from mealclock.functions.splits import TEST_FRACTION
from mealclock.models.search import METRICS, TIME_BUDGET_SECONDS, Search
from mealclock.operators.evaluation import regression_errors
from mealclock.plans import ensemble, ensemble_tuning, estimates, model_selection
from mealclock.plans.backtest import backtest_weekly
from mealclock.plans.comparison import compare_models
from mealclock.plans.ensemble import EnsembleSettings
from mealclock.plans.experiments import Experiment, run_experiments
from mealclock.plans.features import FeatureState, build_features
from mealclock.plans.history import OrderHistory
from mealclock.plans.ingest import export_files_to_features, ingest_export_folder
from mealclock.plans.top_stores import fit_top_store_models
from mealclock.queries.catalog import all_queries
from mealclock.session import build_session
from mealclock.sources.feature_files import FeatureFiles, write_feature_files
from mealclock.sources.stored_table import read_published_table, write_table
from mealclock.sources.streams import BATCH_BYTES, read_parquet_stream
from mealclock.sources.tables import conform_to_schema, read_table
from mealclock.sources.versions import Bundle, VersionedFolder
from mealclock.streaming import changes, export
from mealclock.streaming import new_orders as arrivals

OPTION_HELP = {
    "batch_bytes": "most bytes of input files in one batch",
    "category_profiles": "add five features from each food category's preparation profile",
    "csv": "CSV export files, or a folder of them",
    "data": "folder of input tables",
    "early_stopping": "stop boosting when the validation error no longer falls",
    "every": "run a batch this often, such as '1 minute'; by default, catch up and stop",
    "features": "folder of feature files",
    "feed": "Parquet messages of order changes",
    "folds": "folds in which to search the winning learner again; 0 for none",
    "history": "folder of the stored order history",
    "leak_free": "learn all statistics from the training orders alone",
    "learners": "families to search, separated by commas; by default all of the task",
    "lines": "folder in which Parquet files of export lines arrive",
    "max_distance": "distance from a centroid below which an order gets its cluster's mean",
    "metric": f"what ranks the trials: {', '.join(METRICS)}",
    "min_points": "orders within the radius that make an order a core",
    "model": "folder of the saved model",
    "name": "name of the query, or of the model",
    "new_orders": "Parquet orders that await an estimate",
    "orders": "the order history: Parquet, or a table that another command has published",
    "output": "folder for the results",
    "patience": "trials in a row without a gain that end the search",
    "profiles": "also keep store profiles",
    "radius": "distance within which orders are neighbours",
    "segments": "number of k-means segments in the report",
    "task": "regression predicts an order's duration, classification whether it will be late",
    "test_share": "share of the orders that is held out",
    "time_budget": "seconds after which no further trial starts",
    "trial_log": "folder in which trials are recorded, so that a stopped search can resume",
}


def ingest(spark: SparkSession, csv: str, output: str) -> None:
    """Load a CSV export into a typed order table, and quarantine invalid lines."""
    ingest_export_folder(spark, csv, output)


def export_features(spark: SparkSession, csv: str, output: str) -> None:
    """Build feature files from a CSV export in one restartable run."""
    export_files_to_features(spark, csv, output)


def write_features(
    spark: SparkSession,
    orders: str,
    output: str,
    leak_free: bool = False,
    category_profiles: bool = False,
) -> None:
    """Build feature files from the order history, and save the fitted state for new orders."""
    history = _read(spark, orders)
    table = build_features(
        history, leak_free=leak_free, category_profiles=category_profiles
    )
    table.state.to_bundle().save(spark, f"{output}/state")
    write_feature_files(table.wide_text(), output)


def top_stores(spark: SparkSession, orders: str, output: str) -> None:
    """Fit a linear model and a regression tree to the ten busiest stores."""
    fit_top_store_models(_read(spark, orders), output).show()


def select_model(
    spark: SparkSession,
    features: str,
    orders: str,
    output: str,
    time_budget: float = TIME_BUDGET_SECONDS,
    patience: int = Search.patience,
    metric: str = Search.metric,
    learners: str | None = None,
    test_share: float = TEST_FRACTION,
) -> None:
    """Tune boosted models on three feature sets and compare them with the store baseline."""
    history = _read(spark, orders)
    search = _search(time_budget, patience, metric, learners)
    matrix = FeatureFiles.read(spark, features).matrix().holding_out(test_share)
    if VersionedFolder(spark, f"{features}/state").latest_version():
        state = FeatureState.from_bundle(Bundle.load(spark, f"{features}/state"))
    else:
        state = FeatureState.fit(history)
    model_selection.compare_feature_sets(matrix, history, output, search, state).show()


def experiment(
    spark: SparkSession,
    orders: str,
    output: str,
    name: str,
    task: str = Experiment.task,
    metric: str = Experiment.metric,
    learners: str | None = None,
    time_budget: float = TIME_BUDGET_SECONDS,
    test_share: float = TEST_FRACTION,
    folds: int = 0,
) -> None:
    """Run one model search with optional cross-validation, and save the best model by name."""
    config = Experiment(
        name, task, metric, _names(learners), time_budget, test_share, folds
    )
    run_experiments(_read(spark, orders), [config], output).show()


def train(
    spark: SparkSession,
    orders: str,
    model: str,
    time_budget: float = TIME_BUDGET_SECONDS,
    patience: int = Search.patience,
    metric: str = Search.metric,
    learners: str | None = None,
    test_share: float = TEST_FRACTION,
    trial_log: str | None = None,
) -> None:
    """Search for the best delivery-time model and save it with its feature state."""
    history = _read(spark, orders)
    search = _search(time_budget, patience, metric, learners)
    estimates.DeliveryModel.fit(history, search, trial_log, test_share).save(
        spark, model
    )


def estimate(spark: SparkSession, model: str, new_orders: str, output: str) -> None:
    """Write delivery estimates for new orders using the best model saved by any search."""
    estimates.write_estimates(
        _read(spark, new_orders, schema.NEW_ORDERS), model, output
    )


def train_ensemble(
    spark: SparkSession,
    orders: str,
    output: str,
    radius: float = EnsembleSettings.radius,
    min_points: int = EnsembleSettings.min_points,
    max_distance: float = EnsembleSettings.max_distance,
    segments: int = EnsembleSettings.n_segments,
    test_share: float = TEST_FRACTION,
    early_stopping: bool = False,
) -> None:
    """Fit the cluster ensemble, and write its model, test predictions and report."""
    params = (radius, min_points, max_distance, segments, test_share, early_stopping)
    ensemble.train_ensemble(_read(spark, orders), output, EnsembleSettings(*params))


def tune_ensemble(
    spark: SparkSession,
    orders: str,
    output: str,
    segments: int = EnsembleSettings.n_segments,
    test_share: float = TEST_FRACTION,
    early_stopping: bool = False,
) -> None:
    """Like 'train-ensemble', but tune radius, min-points and max-distance on a validation set."""
    base_settings = EnsembleSettings(
        n_segments=segments, test_share=test_share, early_stopping=early_stopping
    )
    trials_df = ensemble_tuning.tune_ensemble(
        _read(spark, orders), output, base_settings
    )
    write_table(trials_df, f"{output}/tuning").read().where("is_best").show()


def compare(
    spark: SparkSession,
    orders: str,
    output: str,
    time_budget: float = TIME_BUDGET_SECONDS,
    test_share: float = TEST_FRACTION,
) -> None:
    """Evaluate both ensembles against their boosters, a tuned model and the store baseline."""
    settings = EnsembleSettings(test_share=test_share)
    search = Search(time_budget=time_budget)
    write_table(
        compare_models(_read(spark, orders), settings, search), output
    ).read().show()


def backtest(
    spark: SparkSession,
    orders: str,
    output: str,
    radius: float = EnsembleSettings.radius,
    min_points: int = EnsembleSettings.min_points,
    max_distance: float = EnsembleSettings.max_distance,
    early_stopping: bool = False,
) -> None:
    """Retrain and save the cluster ensemble for each week, and score that week's orders."""
    settings = EnsembleSettings(
        radius, min_points, max_distance, test_share=0, early_stopping=early_stopping
    )
    scored_df = backtest_weekly(
        _read(spark, orders), output, ensemble.ensemble_pipeline(settings)
    )
    regression_errors(scored_df, ["week_start"]).orderBy("week_start").show()


def route(spark: SparkSession, model: str, new_orders: str, output: str) -> None:
    """Write delivery estimates for new orders with a model saved by 'train-ensemble'."""
    orders = _read(spark, new_orders, schema.NEW_ORDERS)
    write_table(ensemble.ClusterEnsemble.load(spark, model).route(orders), output)


def start_history(
    spark: SparkSession, orders: str, history: str, profiles: bool = False
) -> None:
    """Initialize the order history as a table that supports upserts."""
    OrderHistory(spark, history).start(_read(spark, orders), profiles)


def merge_feed(spark: SparkSession, feed: str, history: str) -> None:
    """Upsert order changes into the stored history, and refresh the affected profiles."""
    OrderHistory(spark, history).merge(_read(spark, feed, schema.ORDER_FEED))


def stream_ingest(
    spark: SparkSession,
    lines: str,
    output: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Ingest a stream of export lines, quarantining invalid lines and auditing each file."""
    stream = read_parquet_stream(spark, lines, schema.EXPORT_LINES, batch_bytes)
    export.ingest_lines(stream, output, every).awaitTermination()


def stream_orders(
    spark: SparkSession,
    feed: str,
    output: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Maintain each order's latest state from the change feed."""
    stream = read_parquet_stream(spark, feed, schema.ORDER_FEED, batch_bytes)
    changes.track_latest_orders(stream, output, every).awaitTermination()


def stream_prep(
    spark: SparkSession,
    feed: str,
    output: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Maintain each store's preparation time mean and standard deviation from the change feed."""
    stream = read_parquet_stream(spark, feed, schema.ORDER_FEED, batch_bytes)
    changes.track_prep_moments(stream, output, every).awaitTermination()


def stream_load(
    spark: SparkSession,
    new_orders: str,
    output: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Maintain the mean load by market and hour from incoming orders."""
    stream = read_parquet_stream(spark, new_orders, schema.NEW_ORDERS, batch_bytes)
    arrivals.track_hourly_load(stream, output, every).awaitTermination()


def stream_strain(
    spark: SparkSession,
    new_orders: str,
    orders: str,
    output: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Compute each incoming order's load relative to the historical mean for its hour."""
    stream = read_parquet_stream(spark, new_orders, schema.NEW_ORDERS, batch_bytes)
    arrivals.track_relative_load(
        stream, _read(spark, orders), output, every
    ).awaitTermination()


def stream_estimates(
    spark: SparkSession,
    model: str,
    new_orders: str,
    output: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Score each incoming order with the booster of a model saved by 'train-ensemble'."""
    stream = read_parquet_stream(spark, new_orders, schema.NEW_ORDERS, batch_bytes)
    arrivals.score_new_orders(stream, model, output, every).awaitTermination()


def stream_errors(
    spark: SparkSession,
    new_orders: str,
    feed: str,
    orders: str,
    output: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Track the store baseline's error by joining incoming orders to their delivery events."""
    orders_df = read_parquet_stream(spark, new_orders, schema.NEW_ORDERS, batch_bytes)
    changes_df = read_parquet_stream(spark, feed, schema.ORDER_FEED, batch_bytes)
    history = _read(spark, orders)
    changes.track_baseline_errors(
        orders_df, changes_df, history, output, every
    ).awaitTermination()


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query over a folder of tables, and show or publish its result."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"Unknown query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data)
    if output:
        write_table(result, output)
    else:
        result.show()


COMMANDS: tuple[Callable[..., None], ...] = (
    ingest,
    export_features,
    write_features,
    top_stores,
    select_model,
    experiment,
    train,
    estimate,
    train_ensemble,
    tune_ensemble,
    compare,
    backtest,
    route,
    start_history,
    merge_feed,
    stream_ingest,
    stream_orders,
    stream_prep,
    stream_load,
    stream_strain,
    stream_estimates,
    stream_errors,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        "mealclock", description="Delivery-time analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the selected command, creating a session if ``spark`` is not given."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("mealclock").setLevel(logging.INFO)
    command(spark or build_session(f"mealclock {command.__name__}"), **options)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    text = OPTION_HELP[parameter.name]
    default = parameter.default
    if default is inspect.Parameter.empty or default is None:
        parser.add_argument(flag, required=default is not None, help=text)
    elif default is False:
        parser.add_argument(flag, action="store_true", help=text)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"{text} ({default})"
        )


def _names(comma_separated: str | None) -> list[str]:
    return comma_separated.split(",") if comma_separated else []


def _search(
    time_budget: float, patience: int, metric: str, learners: str | None
) -> Search:
    search = Search(time_budget=time_budget, patience=patience, metric=metric)
    return search.among(_names(learners)) if learners else search


def _read(
    spark: SparkSession, path: str, table_schema: StructType = schema.ORDERS
) -> DataFrame:
    if VersionedFolder(spark, path).latest_version():
        return conform_to_schema(read_published_table(spark, path), table_schema, path)
    return read_table(spark, path, table_schema)
