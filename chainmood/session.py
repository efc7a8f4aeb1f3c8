"""SparkSession factory with recommended settings. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # AQE sizes shuffle partitions and splits skewed join keys and skewed months on write.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints; long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Random forests shuffle their split statistics as objects, which Kryo serializes faster.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their stages, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "chainmood",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
