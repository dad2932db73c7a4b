"""SparkSession factory with the tuning configuration for the jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These settings don't affect results, so the jobs also run in an externally created session.
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the launcher."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**TUNING_CONFIG, **(overrides or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
