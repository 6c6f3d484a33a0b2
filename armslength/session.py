"""Recommended Spark session settings. All jobs also run without them."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression makes plans four times slower to
    # build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs rerun the same plans; at the default cache size, their generated
    # code is evicted.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming jobs accept arbitrarily late data, so their state must be able to grow beyond the
    # JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with ``SETTINGS`` and any ``overrides``.

    The master and resource settings come from ``overrides`` or spark-submit.
    """
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("armslength").config(map=settings).getOrCreate()
