"""Tests for sparse one-hot encoding: parity with dense encoding and high-cardinality columns."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression

from mealclock.operators.encoding import MAX_DUMMIES, Vocabulary
from mealclock.operators.sparse_encoding import SparseVocabulary
from mealclock.sources.tables import read_deliveries, read_new_orders
from mealclock.stages.preparation import CATEGORIES
from tests.compare import physical_plan


def test_sparse_encoding_matches_dense_including_null_and_unseen_values(
    spark, made_up_dir
):
    history = read_deliveries(spark, made_up_dir)
    columns = [*CATEGORIES, "store_id"]
    dense = Vocabulary.fit(history, columns)
    sparse = SparseVocabulary.fit(history, columns)
    encoded = sparse.encode(read_new_orders(spark, made_up_dir), names="names")
    assert "Python" not in physical_plan(encoded)
    expected = dense.indicators("double"), dense.active_dummies()
    rows = encoded.select(vector_to_array("features"), "names", *expected).collect()
    assert [row[:2] for row in rows] == [row[2:] for row in rows]
    assert {len(row.names) for row in rows} == {3, 4}


def test_model_trains_on_vocabulary_exceeding_dense_limit(cramped):
    n_stores = 3 * MAX_DUMMIES
    # Skew the data so that a third of the rows belong to one store.
    store = f"if(id < {n_stores}, id * 7 - 1000, 1) AS store"
    df = cramped.range(n_stores * 3 // 2).selectExpr(
        "id AS order_id", store, "'x' AS kind"
    )
    vocabulary = SparseVocabulary.fit(df, ["kind", "store"])
    encoded = (
        vocabulary.encode(df)
        .selectExpr("store", "features", "store % 2 AS label")
        .cache()
    )
    assert vocabulary.size == n_stores + 1
    for store, vector, _ in encoded.collect():
        assert vector == Vectors.sparse(
            vocabulary.size, [0, 1 + (store + 1000) // 7], [1, 1]
        )
    model = LinearRegression(maxIter=8).fit(encoded)
    assert model.summary.r2 == pytest.approx(1, abs=0.01)
    encoded.unpersist()


def test_all_null_column_encodes_to_empty_vector(spark):
    df = spark.sql("SELECT 1L AS order_id, string(NULL) AS kind, 'mine' AS _value")
    (row,) = SparseVocabulary.fit(df, ["kind"]).encode(df, names="names").collect()
    assert row == (1, None, "mine", Vectors.sparse(0, []), [])
