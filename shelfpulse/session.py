"""Spark session configuration for CLI jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE = "spark.sql.streaming.stateStore"

STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Let Spark clean up checkpoints that a long-running stream no longer references.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column operation makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **STATE_SETTINGS,
}


def build_session(
    app_name: str = "shelfpulse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with skew join optimization and an off-heap RocksDB state store.

    These settings do not affect results, so the library also works with your own session.
    """
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
