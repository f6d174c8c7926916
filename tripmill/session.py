"""SparkSession builder and recommended configuration for tripmill jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this has min/max stats, so incremental jobs skip old bronze files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site costs ten JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Incremental jobs repeatedly reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Isolated sessions would recompile those classes for each stream.
    "spark.sql.artifact.isolation.enabled": "false",
    # Avoid opening a web port for unattended jobs; use event logs to debug them.
    "spark.ui.enabled": "false",
}

# For local mode with small datasets, where fixed overhead dominates the runtime.
LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    # Listing a local directory on the driver is faster than launching a task to list it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Without Hadoop's native library, each local file creation or rename spawns a subprocess.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    # Writing one file per day has high per-file overhead, so spread the work across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    app_name: str = "tripmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the deployment."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
