"""Features for clustering and the ensemble: ten scaled numerics and three one-hot categoricals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from mealclock.functions.splits import TEST_FRACTION
from mealclock.models.matrix import FeatureMatrix
from mealclock.operators.dbscan import PointSet
from mealclock.runtime import (
    prevent_filter_pushdown,
    run_concurrently,
    ensure_min_parallelism,
    store_columns,
)
from mealclock.schema import NUMERICS, ORDERS, require_columns
from mealclock.stages.preparation import (
    CATEGORIES,
    DummyAssembler,
    DummyAssemblerModel,
    GroupMode,
    GroupModeModel,
    OrderSplitter,
    PopulationScaler,
    PopulationScalerModel,
)

IS_TRAIN = "split = 'train'"
IS_USABLE = "split IS NOT NULL"


class OrderEncoder(NamedTuple):
    """The fitted :func:`encoding_stages`, which convert a raw order to a feature vector."""

    categories: GroupModeModel
    screen: OrderSplitter
    scaling: PopulationScalerModel
    dummies: DummyAssemblerModel

    def points(
        self, encoded_orders: DataFrame, extra_coordinates: Sequence[str] = ()
    ) -> PointSet:
        """Convert encoded orders to points for density clustering."""
        category_codes = [
            self.dummies.vocabulary.position(column) for column in CATEGORIES
        ]
        return PointSet(encoded_orders, [*NUMERICS, *extra_coordinates], category_codes)


def encoding_stages(
    test_fraction: float = TEST_FRACTION,
) -> tuple[GroupMode, OrderSplitter, PopulationScaler, DummyAssembler]:
    """Return the stages that encode raw orders as features.

    The scaler is fitted on training orders, and the dummy vocabulary on all usable orders.
    """
    return (
        GroupMode(),
        OrderSplitter(testShare=test_fraction),
        PopulationScaler(fitWhere=IS_TRAIN),
        DummyAssembler(fitWhere=IS_USABLE),
    )


def build_ensemble_matrix(
    orders: DataFrame, test_fraction: float = TEST_FRACTION
) -> tuple[FeatureMatrix, OrderEncoder]:
    """Materialize the complete orders and return their feature matrix and the fitted encoder.

    In addition to ``features``, each row keeps its store, scaled numerics and three categoricals.
    """
    require_columns(orders, ORDERS.names, "The order history")
    mode_estimator, splitter, *estimators = encoding_stages(test_fraction)
    mode_model = mode_estimator.fit(orders)
    split_orders = splitter.transform(
        mode_model.transform(ensure_min_parallelism(orders))
    )
    projected = split_orders.select(
        "order_id", "store_id", "split", "duration", *NUMERICS, *CATEGORIES
    )
    complete_orders = store_columns(
        prevent_filter_pushdown(projected).where(IS_USABLE), "orders"
    )
    fit_tasks = (partial(estimator.fit, complete_orders) for estimator in estimators)
    scaler, assembler = run_concurrently(orders.sparkSession, *fit_tasks)
    matrix = FeatureMatrix(
        assembler.transform(scaler.transform(complete_orders)), assembler.feature_names
    )
    encoder = OrderEncoder(mode_model, splitter, scaler, assembler)
    return matrix.coded_as(assembler.coded(matrix.rows)), encoder
