"""Build a Spark session tuned for the library's jobs. These settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # One dataset can make up a third of a table, so splitting its skewed join partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pruning the partitions of unselected members is worthwhile even if the selection is too large to broadcast.
    "spark.sql.optimizer.dynamicPartitionPruning.reuseBroadcastOnly": "false",
    # A row can contain an entire file, so the default batch size of 4096 rows is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Store streaming state in RocksDB because the tracked event IDs outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Wide schemas generate methods too long for the JVM to JIT-compile. Above this limit, Spark splits the code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Micro-batches and graph searches repeat their plans. A shared class loader and a larger cache avoid recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression takes longer than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName("shelfmark").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
