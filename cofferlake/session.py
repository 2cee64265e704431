"""SparkSession builders for the CLI and local development. The jobs also accept any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs block on row counts delivered through this queue, so it must not overflow.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "1000000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Isolation gives each cloned session its own class loader, forcing recompilation. No job adds jars, so disable it.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark renders the query plan at every stage, even if nothing displays it.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

# For tests and small samples: thousands of tiny jobs run faster without the JVM's optimising JIT compiler.
SHORT_JOB_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m"
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended config. Master and resources come from ``spark-submit``."""
    conf = {**RECOMMENDED_CONF, **(settings or {})}
    return SparkSession.builder.appName("cofferlake").config(map=conf).getOrCreate()


def create_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": str(cores),
            # On a local disk, listing directories on the driver is faster than launching a listing job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
