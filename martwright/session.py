"""Create a SparkSession with settings tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution choose broadcast joins and split skewed partitions from runtime shuffle sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming aggregations never evict keys, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Most writes target a single partition, so avoid the unnecessary sort by partition columns.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # A nightly run has several hundred stages, many of them similar; the codegen cache defaults to 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# In local mode one JVM runs the batch work and compiles all generated code, so favor throughput over short GC pauses.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m"
}


def get_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit is used."""
    is_local = (master or "").partition("[")[0] == "local"
    settings = SETTINGS | (LOCAL_SETTINGS if is_local else {}) | dict(overrides or {})
    builder = SparkSession.builder.appName("martwright").config(map=settings)
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
