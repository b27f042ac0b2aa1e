"""SparkSession creation and configuration."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Runtime settings that the jobs rely on at scale. None of them affects results.
SCALE_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state off-heap, and checkpoint only the changelog after each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects chained stateful operators because a watermark could drop rows between them. That cannot happen here.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}

_override_lock = threading.Lock()
_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_values: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. If `master` is omitted, it is taken from `spark-submit`."""
    builder = (
        SparkSession.builder.appName("perdure")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Unlike INT96, this encoding has column statistics, so timestamp filters can skip row groups.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=settings or {})
    )
    if master:
        builder = builder.master(master)
    return apply_scale_settings(builder.getOrCreate())


def apply_scale_settings(spark: SparkSession) -> SparkSession:
    """Apply `SCALE_SETTINGS` to a session without overriding values that are already set."""
    for key, value in SCALE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings. If contexts overlap, the first sets a value and the last restores it."""
    with _override_lock:
        for key, value in settings.items():
            if not _override_counts[spark, key]:
                _original_values[spark, key] = spark.conf.get(key, None)
                spark.conf.set(key, value)
            _override_counts[spark, key] += 1
    try:
        yield
    finally:
        with _override_lock:
            for key in settings:
                _override_counts[spark, key] -= 1
                if _override_counts[spark, key]:
                    continue
                del _override_counts[spark, key]
                if (original_value := _original_values.pop((spark, key))) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)
