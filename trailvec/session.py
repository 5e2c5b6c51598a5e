"""SparkSession setup with the configuration the jobs are tuned for. Results do not depend on it."""

from pyspark.sql import SparkSession

# Static configuration that can only be set at Spark startup.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults applied unless the cluster or the caller has already set them.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
}


def get_session(config_overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with optional configuration overrides."""
    spark = SparkSession.builder.config(
        map=STARTUP_CONFIG | (config_overrides or {})
    ).getOrCreate()
    for key, value in DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
