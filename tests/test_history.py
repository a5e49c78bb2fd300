"""Tests for merging the change feed into the order history and refreshing store profiles."""

from __future__ import annotations

import pytest

from mealclock.operators.profiles import store_profiles
from mealclock.plans.history import OrderHistory
from mealclock.schema import ORDER_FEED
from mealclock.sources.versions import VersionedFolder
from tests.compare import assert_same_rows
from tests.made_up import make_df, make_message, order

DELIVERIES = [order(n, 1000 + 100 * n, store_id=1 + n // 2) for n in range(8)]

# Order 0 has two updates with the same timestamp. Order 2 moves to store 3, leaving store 2
# with a single order. Order 9 is an insert.
MESSAGES = [
    make_message(1, 5, order(0, 1500, subtotal=1)),
    make_message(2, 5, order(0, 1600, subtotal=None)),
    make_message(3, 1, order(0, 1700, subtotal=3)),
    make_message(4, 1, order(2, 1200, store_id=3)),
    make_message(5, 1, order(9, None, store_id=5)),
    make_message(6, 2, order(9, 1800, store_id=5)),
]


def started(spark, path):
    history = OrderHistory(spark, str(path))
    history.start(make_df(spark, DELIVERIES), with_profiles=True)
    return history


def assert_same_history(actual, expected):
    assert_same_rows(actual.orders.read().toArrow(), expected.orders.read().toArrow())
    assert_same_rows(
        actual.profiles.read().toArrow(), expected.profiles.read().toArrow()
    )


@pytest.fixture(scope="module")
def merged(spark, tmp_path_factory):
    history = started(spark, tmp_path_factory.mktemp("history"))
    history.merge(make_df(spark, MESSAGES, ORDER_FEED))
    return history


def test_merge_upserts_full_row_from_latest_message(merged):
    changed_df = merged.orders.read().where("origin != 'history'")
    assert sorted(
        changed_df.select("order_id", "origin", "message_id", "subtotal").collect()
    ) == [
        (0, "updated", 2, None),
        (2, "updated", 4, 1000),
        (9, "inserted", 6, 1000),
    ]


def test_incremental_profile_refresh_matches_full_recompute(merged):
    profiles_df = merged.profiles.read()
    assert dict(profiles_df.select("store_id", "touched").collect()) == {
        1: True,
        3: True,
        4: False,
    }
    recomputed_df = store_profiles(merged.orders.read())
    assert_same_rows(profiles_df.drop("touched").toArrow(), recomputed_df.toArrow())


def test_merge_is_idempotent_and_independent_of_batch_order(spark, merged, tmp_path):
    history = started(spark, tmp_path)
    for batch in (MESSAGES[1::2], MESSAGES[::2], [], MESSAGES * 2):
        history.merge(make_df(spark, batch, ORDER_FEED))
    assert_same_history(history, merged)


def test_retry_completes_merge_interrupted_between_table_commits(
    spark, merged, tmp_path, monkeypatch
):
    history = started(spark, tmp_path)
    feed_df = make_df(spark, MESSAGES, ORDER_FEED)
    original_publish = VersionedFolder.publish

    def fail_on_orders_publish(folder, *args):
        if folder.path.endswith("/orders"):
            raise InterruptedError
        original_publish(folder, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "publish", fail_on_orders_publish)
        history.merge(feed_df)
    assert history.orders.read().where("origin = 'history'").count() == len(DELIVERIES)
    history.merge(feed_df)
    assert_same_history(history, merged)
