"""Atomic, versioned publishing of job output.

A run writes its data to new subdirectories, then commits a numbered manifest that references them,
such as ``version-000001.json``. Readers use the latest manifest, so an interrupted run leaves the
previous version current, and a rerun supersedes it without deleting any files.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mealclock.runtime import run_concurrently

logger = logging.getLogger(__name__)


class NotPublishedError(FileNotFoundError):
    """Raised when a directory has no published version."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer published to the same directory first."""


class VersionedFolder:
    """A versioned, single-writer directory on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self.path = root.toString()
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())

    def latest_version(self) -> int:
        """Return the latest version, or 0. Uses binary search to avoid a directory listing."""
        if not self._files.isDirectory(self._hadoop_path(self.path)):
            return 0
        upper = 1
        while not self._is_missing(upper):
            upper *= 2
        return (
            bisect_left(range(upper), True, lo=upper // 2 + 1, key=self._is_missing) - 1
        )

    def manifest(self, version: int | None = None) -> dict[str, Any]:
        """Read the manifest for ``version``, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        if version == 0:
            raise NotPublishedError(f"No run has finished writing to {self.path}")
        stream = self._files.open(self._manifest_path(version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish(
        self, manifest: Mapping[str, Any], base_version: int | None = None
    ) -> None:
        """Commit ``manifest`` as the next version, failing if ``base_version`` is stale."""
        version = (self.latest_version() if base_version is None else base_version) + 1
        temp_path = self._hadoop_path(self.locate(f"_draft-{uuid.uuid4().hex}"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest, indent=1, default=str).encode())
        finally:
            stream.close()
        target_path = self._manifest_path(version)
        if not (
            self._is_missing(version) and self._files.rename(temp_path, target_path)
        ):
            raise ConcurrentWriteError(
                f"Version {version} of {self.path} exists already"
            )
        logger.info("Published version %d of %s", version, self.path)

    def new_part(self, prefix: str = "data") -> str:
        """Generate a unique subdirectory name."""
        return f"{prefix}-{uuid.uuid4().hex}"

    def locate(self, name: str) -> str:
        """Resolve a relative name, such as a manifest entry, to its full path."""
        return f"{self.path}/{name}"

    def _manifest_path(self, version: int) -> Any:
        return self._hadoop_path(self.locate(f"version-{version:06d}.json"))

    def _is_missing(self, version: int) -> bool:
        return not self._files.exists(self._manifest_path(version))


@dataclass(frozen=True)
class Bundle:
    """Artifacts that are saved together, such as a model and its lookup tables, or a job report.

    ``values`` are small and saved as JSON; ``tables`` may be any size and are saved as Parquet.
    """

    values: Mapping[str, Any]
    tables: Mapping[str, DataFrame]

    def table(self, name: str) -> DataFrame:
        """Return the table ``name``, or raise ``ValueError`` if the bundle does not contain it."""
        if name not in self.tables:
            raise ValueError(
                f"Expected a saved model with {name}; this one is of another kind"
            )
        return self.tables[name]

    def with_values(self, **values: Any) -> Bundle:
        """Return a copy of this bundle with ``values`` merged in."""
        return Bundle({**self.values, **values}, self.tables)

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the bundle as the next version at ``path``."""
        folder = VersionedFolder(spark, path)

        def write_part(name: str, df: DataFrame) -> tuple[str, dict[str, str]]:
            part = folder.new_part(name)
            df.write.parquet(folder.locate(part))
            return name, {"part": part, "schema": df.schema.toDDL()}

        entries = run_concurrently(
            spark, *(partial(write_part, *item) for item in self.tables.items())
        )
        folder.publish({"values": self.values, "tables": dict(entries)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Bundle:
        """Load the latest bundle published at ``path``."""
        folder = VersionedFolder(spark, path)
        manifest = folder.manifest()

        def read_part(part: str, schema: str) -> DataFrame:
            return spark.read.schema(StructType.fromDDL(schema)).parquet(
                folder.locate(part)
            )

        tables = {
            name: read_part(**entry) for name, entry in manifest["tables"].items()
        }
        return cls(manifest["values"], tables)


def write_report(spark: SparkSession, output_dir: str, **metrics: Any) -> None:
    """Publish a job's metrics as JSON under ``<output_dir>/report``."""
    VersionedFolder(spark, f"{output_dir}/report").publish(metrics)


def read_report(spark: SparkSession, output_dir: str) -> dict[str, Any]:
    """Read the metrics of the last completed job in ``output_dir``."""
    return VersionedFolder(spark, f"{output_dir}/report").manifest()
