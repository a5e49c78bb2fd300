"""Parquet tables with atomic overwrite, append and upsert.

Upserts are merge-on-read: only the changed rows are written, as a *patch* that readers apply to
the existing data. The newest patches are periodically compacted, along with any older data no
larger than their combined size. So each row is rewritten a logarithmic number of times, and the
number of patches per read stays bounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from mealclock.operators.lookup import Lookup
from mealclock.runtime import materialize, rows_per_task, create_small_dataframe
from mealclock.sources.versions import VersionedFolder

MAX_PATCHES = 16
MAX_KEY_RANGES = 32

# Patch column that is false for tombstones, the rows that mark a key as deleted.
_IS_LIVE = "_is_live"


@dataclass(frozen=True)
class _Snapshot:
    """A table version: its Parquet directories and the last committed micro-batch id.

    Rows in ``patches`` override rows with the same ``keys`` in ``paths`` and in earlier patches.
    """

    version: int = 0
    paths: Sequence[str] = ()
    batch_id: int | None = None
    patches: Sequence[str] = ()
    keys: Sequence[str] = ()

    def includes(self, batch_id: int | None) -> bool:
        if batch_id is None or self.batch_id is None:
            return False
        # A stream only ever replays its last batch. Skipping earlier ids would lose new rows.
        if batch_id < self.batch_id:
            raise RuntimeError(
                f"Batch {batch_id} cannot follow batch {self.batch_id}: the stream has lost its "
                "progress folder, or the table was written by another stream"
            )
        return batch_id == self.batch_id


class StoredTable:
    """A table with a declared schema in a :class:`VersionedFolder`.

    Writes with a streaming ``batch_id`` are idempotent, so a batch replayed after a restart is
    applied exactly once.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = VersionedFolder(spark, path)

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._folder.latest_version()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been committed."""
        return self._snapshot().includes(batch_id)

    def read(self) -> DataFrame:
        """Read the latest committed snapshot. Later writes do not affect the result."""
        return self._rows(_snapshot_from_manifest(self._folder.manifest()))

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        base = self._snapshot()
        if not base.includes(batch_id):
            self._publish(
                replace(base, paths=[self._write(rows)], patches=()), batch_id
            )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` to the table."""
        base = self._snapshot()
        if not base.includes(batch_id):
            base = self._compacted(base) if base.patches else base
            self._publish(
                replace(base, paths=[*base.paths, self._write(rows)]), batch_id
            )

    def compact(self) -> None:
        """Compact the table into fewer files after a stream has added many small ones."""
        self._publish(self._compacted(self._snapshot()), None)

    def edit(self, key_lookup: Lookup) -> PendingUpdate:
        """Begin an upsert or delete for the given keys, which must be unique in this table."""
        base = self._snapshot()
        if base.patches and list(base.keys) != key_lookup.keys:
            raise ValueError(f"{self._folder.path} is keyed by {', '.join(base.keys)}")
        base = replace(base, keys=key_lookup.keys)
        if not base.paths:
            return PendingUpdate(self, base, key_lookup, self._scan(()))
        candidates_df = self._layers(base.paths, base.patches).where(
            _build_key_range_filter(key_lookup)
        )
        matched_df = key_lookup.attach(candidates_df, "left_semi", spread_by=None)
        current_df = (
            _merge_layers(matched_df, base.keys) if base.patches else matched_df
        )
        before = materialize(current_df.where(_IS_LIVE).select(self.schema.names))
        return PendingUpdate(self, base, key_lookup, before)

    def _snapshot(self) -> _Snapshot:
        version = self.version()
        return (
            _snapshot_from_manifest(self._folder.manifest(version), version)
            if version
            else _Snapshot()
        )

    def _schema(self, is_patch: bool) -> StructType:
        return StructType(
            [*self.schema, *[StructField(_IS_LIVE, BooleanType())] * is_patch]
        )

    def _scan(self, parts: Sequence[str], is_patch: bool = False) -> DataFrame:
        if not parts:
            return create_small_dataframe(self.spark, [], self._schema(is_patch))
        reader = self.spark.read.schema(self._schema(is_patch))
        return reader.parquet(*map(self._folder.locate, parts))

    def _layers(self, paths: Sequence[str], patches: Sequence[str]) -> DataFrame:
        """Union the base data and patches, with a ``_layer`` index that increases per patch."""
        base_df = self._scan(paths).withColumn(_IS_LIVE, F.lit(True))
        layers = [base_df, *(self._scan([patch], is_patch=True) for patch in patches)]
        indexed_layers = (
            df.withColumn("_layer", F.lit(i)) for i, df in enumerate(layers)
        )
        return reduce(DataFrame.union, indexed_layers)

    def _rows(self, snapshot: _Snapshot) -> DataFrame:
        base_df = self._scan(snapshot.paths)
        if not snapshot.patches:
            return base_df
        changes_df = _merge_layers(self._layers((), snapshot.patches), snapshot.keys)
        unchanged_df = base_df.join(
            changes_df, list(snapshot.keys), "left_anti"
        ).select(self.schema.names)
        return unchanged_df.union(changes_df.where(_IS_LIVE).select(self.schema.names))

    def _compacted(self, snapshot: _Snapshot) -> _Snapshot:
        compacted_part = self._write(
            self._rows(snapshot).hint("rebalance"), snapshot.keys
        )
        return replace(snapshot, paths=[compacted_part], patches=())

    def _patched(self, base: _Snapshot, patch_df: DataFrame) -> _Snapshot:
        """Return ``base`` with a new patch, compacting if this exceeds ``MAX_PATCHES``."""
        patches = [*base.patches, self._write(patch_df, base.keys, is_patch=True)]
        if len(patches) > MAX_PATCHES:
            sizes = [self._scan([part]).count() for part in patches]
            if self._scan(base.paths).count() <= sum(sizes):
                return self._compacted(replace(base, patches=patches))
            candidate_starts = (
                i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])
            )
            merge_start = next(candidate_starts, len(patches) - 2)
            merged_df = _merge_layers(
                self._layers((), patches[merge_start:]), base.keys
            )
            patches[merge_start:] = [self._write(merged_df, base.keys, is_patch=True)]
        return replace(base, patches=patches)

    def _write(
        self, rows: DataFrame, keys: Sequence[str] = (), is_patch: bool = False
    ) -> str:
        """Write a part, sorting each file by ``keys`` so Parquet pages cover narrow key ranges."""
        schema = self._schema(is_patch)
        part = self._folder.new_part("patch" if is_patch else "data")
        rows = rows.select(schema.names).to(schema)
        sorted_df = rows.sortWithinPartitions(*keys) if keys else rows
        sorted_df.write.parquet(self._folder.locate(part))
        return part

    def _publish(self, snapshot: _Snapshot, batch_id: int | None) -> None:
        """Commit ``snapshot`` as the next version after its base version."""
        manifest = asdict(
            snapshot if batch_id is None else replace(snapshot, batch_id=batch_id)
        )
        base_version = manifest.pop("version")
        self._folder.publish({"schema": self.schema.toDDL(), **manifest}, base_version)


def write_table(rows: DataFrame, path: str) -> StoredTable:
    """Publish ``rows`` as the table at ``path``, overwriting any existing contents."""
    table = StoredTable(rows.sparkSession, path, rows.schema.toNullable())
    table.replace(rows)
    return table


def read_published_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of the table at ``path``, using the schema in its manifest."""
    return StoredTable(
        spark, path, VersionedFolder(spark, path).manifest()["schema"]
    ).read()


@dataclass(frozen=True)
class PendingUpdate:
    """An uncommitted update to a set of keys in a table. ``before`` holds their current rows."""

    table: StoredTable
    base: _Snapshot
    keys: Lookup
    before: DataFrame

    def commit(
        self, after: DataFrame, batch_id: int | None = None, *, deletes: bool = False
    ) -> None:
        """Upsert ``after``. With ``deletes``, also delete keys that appear only in ``before``."""
        if self.base.includes(batch_id):
            return
        if not self.base.paths:
            initial_part = self.table._write(after, self.base.keys)
            self.table._publish(replace(self.base, paths=[initial_part]), batch_id)
            return
        patch_df = after.withColumn(_IS_LIVE, F.lit(True))
        if deletes:
            tombstones = self.before.withColumn(_IS_LIVE, F.lit(False))
            patch_df = patch_df.select(tombstones.columns).union(tombstones)
        self.table._publish(self.table._patched(self.base, patch_df), batch_id)


def _snapshot_from_manifest(manifest: dict, version: int = 0) -> _Snapshot:
    return _Snapshot(
        version, **{name: value for name, value in manifest.items() if name != "schema"}
    )


def _build_key_range_filter(key_lookup: Lookup) -> Column:
    """Build a range filter covering all values of the first key, for Parquet page skipping.

    Sparse integer keys get several ranges, so that one correction to an old order does not force
    a batch of new orders to scan everything in between.
    """
    key = F.col(key_lookup.keys[0])
    min_max = F.min(key), F.max(key)
    ranges = key_lookup.table.agg(*min_max).collect()
    low, high = ranges[0]
    if isinstance(low, int) and high - low - key_lookup.n_rows > rows_per_task(
        key_lookup.table.sparkSession
    ):
        width = (high - low) // (MAX_KEY_RANGES - 1) + 1
        buckets = key_lookup.table.groupBy(F.floor(key / width).alias("_stretch"))
        ranges = buckets.agg(*min_max).drop("_stretch").collect()
    return reduce(or_, (key.between(*bounds) for bounds in ranges))


def _merge_layers(layers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Within a layer, live rows take precedence over tombstones."""
    latest = F.max_by(F.struct(*layers.columns), F.struct("_layer", _IS_LIVE))
    return layers.groupBy(*keys).agg(latest.alias("latest")).select("latest.*")
