"""Spark settings tuned for these jobs. They do not affect results, and the library works with any session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Whole-stage code generation turns a projection of fifty features into one method, which the JVM compiles
# slowly or not at all. Beyond these limits Spark generates small methods instead.
WIDE_ROW_SETTINGS = {
    "spark.sql.codegen.maxFields": "24",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A daily run generates more classes than the default codegen cache holds, and evictions repeat JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# Values set by spark-submit or the cluster take precedence over these defaults.
DEFAULT_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    # Split skewed join partitions even if this introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB so that per-ticker and per-bar streaming state is not limited by executor heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Reference counts of active `preferring` blocks, keyed by (session ID, setting name).
_setting_ref_counts: Counter[tuple[int, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("candlemill").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_missing_configs(spark, DEFAULT_SETTINGS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    Blocks may overlap across threads. Each setting is reference-counted and unset when its last block exits.
    """
    session_id = id(spark)
    with _setting_ref_counts_lock:
        acquired_keys = [
            key for key in settings if _setting_ref_counts[session_id, key]
        ] + _set_missing_configs(spark, settings)
        _setting_ref_counts.update((session_id, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in acquired_keys:
                _setting_ref_counts[session_id, key] -= 1
                if not _setting_ref_counts[session_id, key]:
                    del _setting_ref_counts[session_id, key]
                    spark.conf.unset(key)


def _set_missing_configs(
    spark: SparkSession, settings: Mapping[str, object]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, str(settings[key]))
    return missing_keys
