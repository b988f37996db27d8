"""SparkSession setup for the CLI. Library functions work with any session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Size the codegen cache to hold all of a micro-batch's generated code, so the next batch avoids recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression adds latency to each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillwatch", extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, resources and ``spark.checkpoint.dir`` come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | (extra_conf or {}))
        .getOrCreate()
    )
