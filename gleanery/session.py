"""SparkSession setup with defaults tuned for this package's jobs."""

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import gleanery

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Baskets and texts are exploded after a shuffle, so even small partitions are expensive.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Iterative and streaming jobs reuse more plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every Column triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "gleanery", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. The library gives the same results on any session.

    The master, memory, storage credentials and ``spark.checkpoint.dir`` are left to the
    deployment.
    """
    config = {**DEFAULT_SPARK_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value so they ship with the tasks that use them.

    The package then does not need to be installed on the executors.
    """
    cloudpickle.register_pickle_by_value(gleanery)
