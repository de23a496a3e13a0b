"""SparkSession setup with default settings tuned for these jobs."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side fits this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Jobs consist of many short queries that share much of their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied when the settings specify a local master, where one JVM runs many short queries.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    # With a large heap, every sort and aggregation would zero a 64 MB page by default.
    "spark.buffer.pageSize": "2m",
}


def build_session(
    app_name: str,
    settings: Mapping[str, str] | None = None,
    extra_defaults: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults and any ``extra_defaults``.

    ``settings`` and the spark-submit configuration take precedence over both.
    """
    conf = SparkConf().setAppName(app_name).set("spark.ui.enabled", "false")
    settings = dict(settings or {})
    if settings.get("spark.master", "").startswith("local"):
        settings = LOCAL_SETTINGS | settings
    conf.setAll(list(settings.items()))
    context_conf = SparkContext.getOrCreate(conf).getConf()
    defaults = {**RECOMMENDED_SETTINGS, **(extra_defaults or {})}
    effective_settings = {
        key: context_conf.get(key, value) for key, value in defaults.items()
    }
    return SparkSession.builder.config(map=effective_settings).getOrCreate()
