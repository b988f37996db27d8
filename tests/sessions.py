"""Spark session settings that make small inputs exercise the code paths used for large ones."""

from pyspark.sql import SparkSession

from tillwatch.operators.skew import HOT_KEY_ROWS_SETTING

STRESS_CONFIG = {
    HOT_KEY_ROWS_SETTING: "10",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Results must not depend on the time zone, so use one with a half-hour offset and daylight saving.
    "spark.sql.session.timeZone": "America/St_Johns",
}


def create_stress_session(spark: SparkSession) -> SparkSession:
    """Create a session where the hot-key threshold is low, cards span Arrow batches and auto-broadcast is disabled."""
    session = spark.newSession()
    for key, value in STRESS_CONFIG.items():
        session.conf.set(key, value)
    return session
