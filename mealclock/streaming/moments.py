"""Running moments that support exact retraction of an order's contribution.

Floating-point sums accumulate rounding error: retracting an outlier can leave a group of equal
values with non-zero variance. Values are therefore summed as integer nanoseconds in 38-digit
decimals, so the result does not depend on the order of additions and retractions. Only extreme
outliers, whose squares would overflow, are summed separately in floating point.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealclock.operators.lookup import Lookup
from mealclock.runtime import materialize
from mealclock.sources.stored_table import StoredTable
from mealclock.streaming.sinks import upsert_batch

SUMS_SCHEMA = (
    "n_orders long, n_values long, ticks decimal(38, 0), squared_ticks decimal(38, 0), "
    "n_absurd long, absurd_sum double, absurd_squares double"
)

_IS_OUTLIER = "abs(value) > 1e6"
_FIXED_POINT_VALUE = (
    f"CAST(if({_IS_OUTLIER}, 0, coalesce(value, 0)) * 1e9 AS decimal(18, 0))"
)
_SUM_TERMS = {
    "n_orders": "1",
    "n_values": "if(value IS NULL, 0, 1)",
    "ticks": _FIXED_POINT_VALUE,
    "squared_ticks": f"{_FIXED_POINT_VALUE} * {_FIXED_POINT_VALUE}",
    "n_absurd": f"if({_IS_OUTLIER}, 1, 0)",
    "absurd_sum": f"if({_IS_OUTLIER}, value, 0)",
    "absurd_squares": f"if({_IS_OUTLIER}, value * value, 0)",
}

_SUM = "(ticks / 1e9 + if(n_absurd = 0, 0, absurd_sum))"
_SUM_OF_SQUARES = "(squared_ticks / 1e18 + if(n_absurd = 0, 0, absurd_squares))"


def running_mean() -> Column:
    """Compute the mean from the running sums, or NULL if there are no values."""
    return F.expr(f"try_divide({_SUM}, n_values)")


def running_root_mean_square() -> Column:
    """Compute the root mean square from the running sums, or NULL if there are no values."""
    return F.expr(f"sqrt(try_divide({_SUM_OF_SQUARES}, n_values))")


def running_stddev() -> Column:
    """Compute the sample standard deviation from the sums, or NULL for fewer than two values.

    Uses integer division with a remainder because squaring the fixed-point sum would overflow.
    """
    quotient = "(ticks DIV n_values)"
    remainder = "(ticks % n_values)"
    exact = f"(squared_ticks - {quotient} * (ticks + {remainder}) - pow({remainder}, 2) / n_values) / 1e18"
    sum_sq_dev = (
        f"if(n_absurd = 0, {exact}, {_SUM_OF_SQUARES} - pow({_SUM}, 2) / n_values)"
    )
    return F.expr(
        f"if(n_values > 1, sqrt(greatest({sum_sq_dev}, 0) / (n_values - 1)), NULL)"
    )


@dataclass(frozen=True)
class IncrementalMoments:
    """Maintains per-group moments of one value per order as orders are updated or change groups.

    ``settle`` reduces rows with the schema of ``orders`` to the current row per order.
    ``measure`` selects the group ``keys`` and ``value`` of the eligible orders from those rows.
    ``totals`` stores the keys, the :data:`SUMS_SCHEMA` columns and the statistics in ``figures``.
    """

    orders: StoredTable
    totals: StoredTable
    keys: tuple[str, ...]
    settle: Callable[[DataFrame], DataFrame]
    measure: Callable[[DataFrame], DataFrame]
    figures: Mapping[str, Column]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Retract the previous contributions of the batch's orders and add their new ones.

        ``totals`` is committed before ``orders``, so a batch replayed after a failure between
        the two commits finds the same rows to retract.
        """
        if self.orders.has_batch(batch_id):
            return
        changes = Lookup(self.settle(batch), ["order_id"])
        edit = self.orders.edit(changes)
        updated_orders = changes.table
        if self.orders.exists():
            updated_orders = materialize(
                self.settle(edit.before.unionByName(updated_orders))
            )
        deltas = self._terms(updated_orders, "+").union(self._terms(edit.before, "-"))
        upsert_batch(self.totals, deltas, self.keys, self._add_up, batch_id)
        edit.commit(updated_orders, batch_id)

    def _terms(self, orders: DataFrame, sign: str) -> DataFrame:
        terms = (f"{sign}({term}) AS {name}" for name, term in _SUM_TERMS.items())
        return self.measure(orders).selectExpr(*self.keys, *terms)

    def _add_up(self, terms: DataFrame) -> DataFrame:
        sums = terms.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in _SUM_TERMS)
        )
        return sums.withColumns(dict(self.figures))
