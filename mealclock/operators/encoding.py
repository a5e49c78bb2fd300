"""One-hot encoding with named columns and a vocabulary that can be saved and reused."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealclock.models.coding import IndexEncodedRows
from mealclock.operators.lookup import fill_missing_keys
from mealclock.runtime import materialize_with_metrics

SEPARATOR = "__"

# Each category becomes a column, and neither Spark nor the models scale much beyond this.
MAX_DUMMIES = 10_000
_SKETCH_HEADROOM = 4

CategoryValue = int | str


@dataclass(frozen=True)
class Vocabulary:
    """The categories of each source column in ascending order, with one 0/1 dummy per category.

    No reference level is dropped. A NULL or unseen value is encoded as all zeros.
    """

    values: dict[str, list[CategoryValue]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_dummies: int = MAX_DUMMIES
    ) -> Vocabulary:
        """Collect the distinct values of integer and string ``columns`` in one scan."""
        categories = (
            _unpivot_non_null(df, columns).distinct().limit(max_dummies + 1).collect()
        )
        if len(categories) > max_dummies:
            raise _dummy_limit_error(columns, max_dummies)
        dtypes = dict(df.dtypes)
        values: dict[str, list[CategoryValue]] = {column: [] for column in columns}
        for column, category in categories:
            values[column].append(
                category if dtypes[column] == "string" else int(category)
            )
        return cls({column: sorted(levels) for column, levels in values.items()})

    @classmethod
    def fit_while_storing(
        cls,
        df: DataFrame,
        sources: Mapping[str, Column],
        store: Callable[[DataFrame], DataFrame],
        max_dummies: int = MAX_DUMMIES,
    ) -> tuple[DataFrame, Vocabulary]:
        """Materialize ``df`` with ``store`` and fit a vocabulary on ``sources`` in the same pass.

        Categories are collected with bounded-size frequent-items sketches. A sketch is exact until
        it reaches capacity, and an approximate distinct count checks that it stays well below that.
        """
        capacity = F.lit(_SKETCH_HEADROOM * max_dummies)
        top_k = (
            F.call_function("approx_top_k", c, capacity, capacity)
            for c in sources.values()
        )
        approx_distinct = sum(map(F.approx_count_distinct, sources.values()))
        stored_df, (n_distinct, *categories) = materialize_with_metrics(
            df,
            approx_distinct,
            *(F.array_compact(items["item"]) for items in top_k),
            store=store,
        )
        if max(sum(map(len, categories)), n_distinct / 2) > max_dummies:
            raise _dummy_limit_error(sources, max_dummies)
        return stored_df, cls(dict(zip(sources, map(sorted, categories), strict=True)))

    @property
    def dummy_names(self) -> list[str]:
        """The ``<column>__<value>`` name of every dummy, with values left unescaped."""
        return [name for name, *_ in self._entries()]

    def position(self, column: str) -> Column:
        """Return the 1-based category index of ``column``, or 0 for a NULL or unseen value."""
        categories_sql = f"array({self._known_sql(column)})"
        return F.expr(f"int(coalesce(array_position({categories_sql}, {column}), 0))")

    def active_dummies(self) -> Column:
        """Return an array of the names of the dummies set to 1 in each row."""
        is_known = (
            f"{column} IN ({self._known_sql(column) or 'NULL'})"
            for column in self.values
        )
        names = map(F.when, map(F.expr, is_known), map(dummy_name, self.values))
        return F.array_compact(F.array(*names))

    def indicators(self, element_type: str) -> Column:
        """Return all dummies as a single array column, in the order of :attr:`dummy_names`.

        Each one-hot vector is sliced from a constant array holding a single 1 padded with zeros,
        at an offset set by the category index. This is much cheaper than one comparison per dummy.
        """
        vectors = []
        for column, values in self.values.items():
            zeros = f"array_repeat({element_type}(0), {len(values)})"
            template = F.expr(f"concat({zeros}, array({element_type}(1)), {zeros})")
            vectors.append(
                F.slice(template, len(values) + 2 - self.position(column), len(values))
            )
        return F.concat(*vectors)

    def coded(
        self, df: DataFrame, numeric_cols: Sequence[str], element_type: str
    ) -> IndexEncodedRows:
        """Add a ``features`` array of ``numeric_cols`` and each source's :meth:`position`."""
        values = (*map(F.col, numeric_cols), *map(self.position, self.values))
        features = F.array(*(value.cast(element_type) for value in values))
        cardinalities = tuple(map(len, self.values.values()))
        return IndexEncodedRows(df.withColumn("features", features), cardinalities)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the source columns with 0/1 dummy columns named by :func:`column_name`."""
        passthrough = (f"`{name}`" for name in df.columns if name not in self.values)
        dummies = (
            f"tinyint({column} <=> {_literal_sql(value)}) AS `{column_name(name)}`"
            for name, column, value, _ in self._entries()
        )
        return df.selectExpr(*passthrough, *dummies)

    def encode_as_text(self, df: DataFrame) -> DataFrame:
        """Like :meth:`encode`, but pack each source's dummies into one comma-separated column.

        The column name is the comma-separated dummy names. As in :meth:`indicators`, the values
        are sliced from a constant template.
        """
        columns = [f"`{name}`" for name in df.columns if name not in self.values]
        for column, values in self.values.items():
            if n := len(values):
                template = F.lit("0," * n + "1" + ",0" * n)
                start = 2 * (n - self.position(column)) + 3
                names = (column_name(f"{column}{SEPARATOR}{value}") for value in values)
                columns.append(
                    F.substring(template, start, 2 * n - 1).alias(",".join(names))
                )
        return df.select(columns)

    def usage(self, df: DataFrame) -> DataFrame:
        """Return each dummy with its source column, rank and the number of rows where it is 1."""
        active_df = df.select(F.explode(self.active_dummies()).alias("dummy_name"))
        return fill_missing_keys(
            active_df.groupBy("dummy_name").agg(F.count("*").alias("n_orders")),
            ((name, column, rank) for name, column, _, rank in self._entries()),
            "dummy_name string, source_column string, value_rank int",
        )

    def _entries(self) -> Iterator[tuple[str, str, CategoryValue, int]]:
        """Yield the name, source column, value and rank of each dummy."""
        for column, values in self.values.items():
            for rank, value in enumerate(values):
                yield f"{column}{SEPARATOR}{value}", column, value, rank

    def _known_sql(self, column: str) -> str:
        return ", ".join(map(_literal_sql, self.values[column]))


def dummy_name(column: str) -> Column:
    """Build the ``<column>__<value>`` dummy name for each row."""
    return F.concat(F.lit(column + SEPARATOR), F.col(column).cast("string"))


def column_name(feature: str) -> str:
    """Escape a feature name for use as a column name or in a CSV header.

    Spark, like many tools, ignores case in column names and treats dots, commas and quotes
    specially. Everything except lower-case letters, digits, ``_`` and ``-`` is percent-encoded,
    so ``Noodle-Bar`` and ``noodle-bar`` do not collide. :func:`feature_name` is the inverse.
    """
    return re.sub(
        r"[^a-z0-9_-]+",
        lambda match: "".join(f"%{byte:02x}" for byte in match[0].encode()),
        feature,
    )


def feature_name(column: str) -> str:
    """Decode a name escaped by :func:`column_name` back to the feature name."""
    return unquote(column)


def _dummy_limit_error(columns: Iterable[str], limit: int) -> ValueError:
    return ValueError(f"{', '.join(columns)} would need over {limit} dummy columns")


def _unpivot_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into one ``(source_column, value)`` row per non-null cell."""
    string_df = df.selectExpr(*(f"string({column}) AS {column}" for column in columns))
    return string_df.unpivot([], list(columns), "source_column", "value").where(
        "value IS NOT NULL"
    )


def _literal_sql(value: CategoryValue) -> str:
    """Format ``value`` as a SQL literal, hex-encoding strings to prevent SQL injection."""
    return (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
    )
