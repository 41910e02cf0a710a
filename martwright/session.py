"""Build a Spark session tuned for these jobs.

Results do not depend on these settings, so the jobs also run in a caller-provided session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A mart build generates far more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Cluster and spark-submit configuration take precedence over these defaults.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    app_name: str = "martwright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder_conf = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=builder_conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    context_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if key not in builder_conf and not context_conf.contains(key):
            spark.conf.set(key, value)
    return spark
