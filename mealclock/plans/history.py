"""Maintain the stored order history and the store profiles derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealclock.operators.feed import latest, latest_messages
from mealclock.operators.lookup import Lookup
from mealclock.operators.profiles import (
    PREP_INPUTS,
    STORE_KEYS,
    STORE_PROFILE,
    store_profiles,
)
from mealclock.runtime import run_concurrently, materialize
from mealclock.schema import ORDER_FIELDS, ORDERS
from mealclock.sources.stored_table import PendingUpdate, StoredTable


class OrderHistory:
    """Manages the ``orders`` table and the optional ``store_profiles`` table in one folder.

    An order's ``origin`` is ``history``, ``inserted`` (seen only in the feed) or ``updated``.
    Each order stores the version of the message that last changed it, so merges are idempotent
    and batches can arrive in any order. A profile is flagged ``touched`` once a change affects it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        provenance_ddl = "origin string, updated_at timestamp_ntz, message_id long"
        stats_ddl = ", ".join(f"{name} double" for name in STORE_PROFILE)
        profile_schema = f"store_id long, n_orders long, {stats_ddl}, touched boolean"
        self.orders = StoredTable(
            spark, f"{folder}/orders", f"{ORDERS.toDDL()}, {provenance_ddl}"
        )
        self.profiles = StoredTable(spark, f"{folder}/store_profiles", profile_schema)

    def start(self, deliveries: DataFrame, with_profiles: bool = False) -> None:
        """Initialise the history from ``deliveries``, overwriting any existing data."""
        unversioned_orders = deliveries.withColumns(
            {
                "origin": F.lit("history"),
                "updated_at": F.lit(None),
                "message_id": F.lit(None),
            }
        )

        def write_profiles() -> None:
            if with_profiles or self.profiles.exists():
                initial_profiles = store_profiles(deliveries)
                self.profiles.replace(
                    initial_profiles.withColumn("touched", F.lit(False))
                )

        run_concurrently(
            deliveries.sparkSession,
            lambda: self.orders.replace(unversioned_orders),
            write_profiles,
        )

    def merge(self, feed: DataFrame) -> None:
        """Upsert the feed's orders and refresh the affected store profiles, if that table exists.

        Profiles are committed first. If the job fails between the commits, each stored order still
        has its previous store, so a retry produces the same profiles.
        """
        messages = latest_messages(feed).withColumn("origin", F.lit("inserted"))
        changes = Lookup(messages, ["order_id"])
        update = self.orders.edit(changes)
        origin = F.when(F.every(F.col("origin") == "inserted"), "inserted").otherwise(
            "updated"
        )
        upserts = (
            update.before.unionByName(changes.table)
            .groupBy("order_id")
            .agg(latest(ORDER_FIELDS.names), origin.alias("origin"))
            .select("order_id", "latest.*", "origin")
        )
        if self.profiles.exists():
            upserts = materialize(upserts)
            self._refresh_profiles(update, upserts)
        update.commit(upserts)

    def _refresh_profiles(self, update: PendingUpdate, upserts: DataFrame) -> None:
        """Recompute profiles for changed orders' old and new stores; delete any now ineligible."""
        stores = update.before.select(*STORE_KEYS).union(upserts.select(*STORE_KEYS))
        affected_stores = Lookup(stores.dropna().distinct(), STORE_KEYS)
        store_orders = affected_stores.attach(self.orders.read(), "left_semi")
        unchanged = update.keys.attach(store_orders, "left_anti", spread_by=None)
        refreshed = store_profiles(
            materialize(unchanged.unionByName(upserts).select(*PREP_INPUTS))
        )
        self.profiles.edit(affected_stores).commit(
            refreshed.withColumn("touched", F.lit(True)), deletes=True
        )
