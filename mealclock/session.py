"""Spark session builder with the recommended settings for these jobs."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

# These do not affect results; the library also runs in an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Shuffled rows are narrow but expensive to process, so even small shuffles need parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for each column expression slows down wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse more generated classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile longer methods, so Spark should split such code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state holds every order id seen, so it must not be limited by the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# Loopback TCP adds about 40 ms per Python task, and a boosted model runs hundreds in sequence.
# Local mode only, as cluster working directories can exceed the Unix socket path length limit.
LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    app_name: str = "mealclock", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` extend and override the recommended ones."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    if config.get("spark.master", "").startswith("local[") and sys.platform == "linux":
        config = LOCAL_SETTINGS | config
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
