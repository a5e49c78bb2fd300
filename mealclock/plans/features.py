"""Feature engineering job: build the wide numeric training table from the order history.

The job has two phases. :class:`HistoryStatistics` and the dummy vocabulary are *fitted* on an
order history, then used to *transform* that history, held-out orders or new orders.
All statistics are computed before any order is dropped. The vocabulary is fitted before
incomplete orders are dropped, so a dummy column can be all zeros.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealclock.functions.numbers import all_not_null
from mealclock.functions.orders import (
    calendar_columns,
    duration,
    has_plausible_duration,
    estimated_non_prep_seconds,
)
from mealclock.functions.splits import TEST_FRACTION, holdout_split
from mealclock.functions.supply import (
    RELATIVE_LOAD_COLUMNS,
    SUPPLY_COLUMNS,
    RatioFillValues,
)
from mealclock.models.matrix import FeatureMatrix
from mealclock.operators import load, profiles
from mealclock.operators.cleaning import filter_plausible_orders
from mealclock.operators.encoding import Vocabulary
from mealclock.operators.lookup import Lookup, fill_missing_keys
from mealclock.runtime import (
    break_codegen_stage,
    prevent_filter_pushdown,
    run_concurrently,
    materialize,
    ensure_min_parallelism,
    store_columns,
)
from mealclock.schema import (
    CLEAN_CATEGORY,
    HOUR,
    LABEL,
    NEW_ORDERS,
    NON_PREP,
    NUMERICS,
    ORDERS,
    WEEKDAY,
    require_columns,
)
from mealclock.sources.versions import Bundle

NUMERIC_FEATURES = (
    *NUMERICS,
    NON_PREP,
    *SUPPLY_COLUMNS,
    *load.HOURLY_MEANS,
    *RELATIVE_LOAD_COLUMNS,
    *load.WEEKDAY_MEANS,
    *profiles.STORE_PROFILE,
    *profiles.WEEKDAY_PROFILE,
    *profiles.TOTAL_PREP_ESTIMATES,
)

DUMMY_SOURCES = (CLEAN_CATEGORY, "market_id", "order_protocol", HOUR, WEEKDAY)

_LOOKUP_KEYS = {
    "hourly_load": load.HOURLY_KEYS,
    "weekday_load": load.WEEKDAY_KEYS,
    "store_profiles": profiles.STORE_WEEKDAY_KEYS,
}


@dataclass(frozen=True)
class HistoryStatistics:
    """Average load and per-weekday store profiles computed from an order history.

    ``store_counts`` identifies the hot store keys in that history. It is not saved.
    """

    fill: RatioFillValues
    hourly_load: Lookup
    weekday_load: Lookup
    store_profiles: Lookup
    store_counts: DataFrame | None = None

    @classmethod
    def fit(
        cls, history: DataFrame, category_profiles: bool = False
    ) -> HistoryStatistics:
        """Compute the statistics; ``category_profiles`` adds five features per food category."""
        require_columns(history, ORDERS.names, "The order history")

        def fit_store_profiles() -> tuple[Lookup, DataFrame]:
            store_stats = profiles.StoreStatistics.of(history)
            profile_table = store_stats.profiles(category_profiles)
            return (
                Lookup(profile_table, profiles.STORE_WEEKDAY_KEYS),
                store_stats.counts,
            )

        fill_values, load_lookups, profiles_and_counts = run_concurrently(
            history.sparkSession,
            lambda: load.ratio_fill(history),
            lambda: load.hourly_and_weekday_load(history),
            fit_store_profiles,
        )
        return cls(fill_values, *load_lookups, *profiles_and_counts)

    @property
    def numeric_features(self) -> tuple[str, ...]:
        """The names of the numeric features that :meth:`enrich` provides."""
        has_categories = (
            profiles.CATEGORY_PROFILE[0] in self.store_profiles.table.columns
        )
        return NUMERIC_FEATURES + (profiles.CATEGORY_PROFILE if has_categories else ())

    def enrich(
        self, orders: DataFrame, how: str = "inner", are_new: bool = False
    ) -> DataFrame:
        """Add all features. Orders without matching statistics are kept only with a left join.

        The store table is the only lookup that grows with the data. It is joined first so that
        any shuffle happens while the order rows are still narrow. The joins run in separate
        codegen stages because fusing them generates a method too large for the JVM to compile.
        """
        with_calendar = orders.withColumns(calendar_columns())
        counts = self.store_counts
        with_profiles = self.store_profiles.attach(
            with_calendar, how, counts=None if are_new else counts
        )
        with_load = load.with_relative_load(
            break_codegen_stage(with_profiles), self.hourly_load, self.fill, how
        )
        return self.weekday_load.attach(
            break_codegen_stage(with_load), how
        ).withColumns(
            {NON_PREP: estimated_non_prep_seconds(), **profiles.total_prep_columns()}
        )

    def labelled_rows(self, orders: DataFrame) -> DataFrame:
        """Return the label and features of orders with a plausible duration, even if incomplete."""
        enriched = self.enrich(
            ensure_min_parallelism(filter_plausible_orders(orders))
        ).withColumn(LABEL, duration())
        return _select_feature_columns(enriched, (LABEL, *self.numeric_features))


@dataclass(frozen=True)
class FeatureState:
    """The fitted state needed to compute the training table's features for new orders."""

    statistics: HistoryStatistics
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, history: DataFrame, category_profiles: bool = False) -> FeatureState:
        """Fit the state on ``history`` without building its feature table."""
        statistics = HistoryStatistics.fit(history, category_profiles)
        return cls(
            statistics, Vocabulary.fit(statistics.labelled_rows(history), DUMMY_SOURCES)
        )

    def transform(
        self, new_orders: DataFrame, keep_incomplete: bool = False
    ) -> FeatureTable:
        """Compute features for undelivered orders, deduplicated by ``order_id``.

        Orders with missing features are dropped, or kept with NULLs if ``keep_incomplete`` is set.
        """
        require_columns(new_orders, NEW_ORDERS.names, "The table of new orders")
        numeric_columns = self.statistics.numeric_features
        deduplicated = new_orders.dropDuplicates(["order_id"])
        how = "left" if keep_incomplete else "inner"
        enriched = self.statistics.enrich(deduplicated, how, are_new=True)
        rows = prevent_filter_pushdown(
            _select_feature_columns(enriched, numeric_columns)
        )
        return FeatureTable(
            rows if keep_incomplete else rows.dropna(subset=numeric_columns), self
        )

    def to_bundle(self) -> Bundle:
        """Convert the state to an artifact bundle for saving."""
        return Bundle(
            {
                "ratio_fill": asdict(self.statistics.fill),
                "vocabulary": self.vocabulary.values,
            },
            {name: getattr(self.statistics, name).table for name in _LOOKUP_KEYS},
        )

    @classmethod
    def from_bundle(cls, bundle: Bundle) -> FeatureState:
        """Restore the state from a bundle created by :meth:`to_bundle`."""
        lookups = {
            name: Lookup(bundle.table(name), keys, stored=True)
            for name, keys in _LOOKUP_KEYS.items()
        }
        statistics = HistoryStatistics(
            RatioFillValues(**bundle.values["ratio_fill"]), **lookups
        )
        return cls(statistics, Vocabulary(bundle.values["vocabulary"]))


@dataclass(frozen=True)
class FeatureTable:
    """Orders with their 32-bit features. One-hot encoding is deferred to the requested view."""

    rows: DataFrame
    state: FeatureState
    test_share: float = TEST_FRACTION

    @property
    def feature_names(self) -> tuple[str, ...]:
        """The numeric feature names, followed by the dummy column names."""
        return (
            *self.state.statistics.numeric_features,
            *self.state.vocabulary.dummy_names,
        )

    def features(self) -> Column:
        """Return the features as one array column, in the order of :attr:`feature_names`."""
        numeric_array = F.expr(
            f"array({', '.join(self.state.statistics.numeric_features)})"
        )
        return F.concat(numeric_array, self.state.vocabulary.indicators("float"))

    def is_complete(self) -> Column:
        """Return a condition that is true when no numeric feature is NULL."""
        return all_not_null(self.state.statistics.numeric_features)

    def wide(self) -> DataFrame:
        """Return the table with one 0/1 column per dummy variable."""
        return self.state.vocabulary.encode(self.rows)

    def wide_text(self) -> DataFrame:
        """Return :meth:`wide` in the text encoding that is fastest to write to feature files."""
        return self.state.vocabulary.encode_as_text(self.rows)

    def with_active_dummies(self) -> DataFrame:
        """Replace the categorical columns with a list of the names of the dummies set to 1."""
        active_dummies = self.state.vocabulary.active_dummies()
        return self.rows.withColumn("active_dummies", active_dummies).drop(
            *DUMMY_SOURCES
        )

    def matrix(self) -> FeatureMatrix:
        """Build a feature matrix with a separate label column and a train/test split."""
        matrix = FeatureMatrix.of(self.rows, LABEL, self.features(), self.feature_names)
        numeric_columns = self.state.statistics.numeric_features
        encoded = self.state.vocabulary.coded(self.rows, numeric_columns, "float")
        compact_matrix = FeatureMatrix.of(
            encoded.rows, LABEL, F.col("features"), self.feature_names
        )
        return matrix.coded_as(encoded._replace(rows=compact_matrix.rows)).holding_out(
            self.test_share
        )


def build_features(
    orders: DataFrame,
    *,
    leak_free: bool = False,
    category_profiles: bool = False,
    test_share: float = TEST_FRACTION,
) -> FeatureTable:
    """Build the feature table in four scans of the order history.

    Store profiles are derived from durations, so fitting them on all orders leaks test labels
    into the features. With ``leak_free``, all state is fitted on the training orders only and
    then applied to both splits.
    """
    fit_condition = holdout_split(test_share) == "train" if leak_free else F.lit(True)
    statistics = HistoryStatistics.fit(orders.where(fit_condition), category_profiles)
    rows, vocabulary = Vocabulary.fit_while_storing(
        statistics.labelled_rows(orders),
        {name: F.when(fit_condition, F.col(name)) for name in DUMMY_SOURCES},
        lambda df: store_columns(
            df.dropna(subset=statistics.numeric_features), "features"
        ),
    )
    return FeatureTable(rows, FeatureState(statistics, vocabulary), test_share)


def training_durations(orders: DataFrame) -> DataFrame:
    """Return ``order_id`` and ``duration`` for the feature table's orders, without building it."""
    enriched = HistoryStatistics.fit(orders).enrich(filter_plausible_orders(orders))
    flagged = enriched.select(
        "order_id",
        duration().alias("duration"),
        all_not_null(NUMERIC_FEATURES).alias("complete"),
    )
    return materialize(flagged).where("complete").drop("complete")


def count_drop_reasons(orders: DataFrame) -> DataFrame:
    """Count orders by ``outcome``: the first rule that drops them, or ``kept``."""
    rules = {
        "no_market": F.isnull("market_id"),
        "no_created_at": F.isnull("created_at"),
        "no_store_profile": F.isnull(profiles.STORE_PROFILE[0]),
        "duration_rule": ~F.coalesce(has_plausible_duration(), F.lit(False)),
        "missing_value": ~all_not_null(NUMERIC_FEATURES),
        "kept": F.lit(True),
    }
    statistics = HistoryStatistics.fit(orders)
    partial_counts = (
        statistics.enrich(orders, "left")
        .withColumn(
            "outcome", F.coalesce(*(F.when(rule, name) for name, rule in rules.items()))
        )
        .groupBy(
            "outcome",
            F.expr("if(outcome = 'no_store_profile', store_id, NULL) AS store_id"),
        )
        .count()
    )
    # Store and weekday profiles come from a single join. If an unmatched store has a row for
    # another weekday, only its weekday profile was missing.
    profiled_stores = statistics.store_profiles.table.selectExpr(
        "store_id", "'no_weekday_profile' AS cause"
    )
    counts = (
        partial_counts.join(profiled_stores.distinct(), "store_id", "left")
        .groupBy(F.coalesce("cause", "outcome").alias("outcome"))
        .agg(F.sum("count").alias("n_orders"))
    )
    outcomes = [(name,) for name in (*rules, "no_weekday_profile")]
    return fill_missing_keys(counts, outcomes, "outcome string")


def _select_feature_columns(
    enriched: DataFrame, numeric_columns: tuple[str, ...]
) -> DataFrame:
    cast_exprs = (f"CAST({name} AS float) AS {name}" for name in numeric_columns)
    return enriched.selectExpr("order_id", *cast_exprs, *DUMMY_SOURCES)
