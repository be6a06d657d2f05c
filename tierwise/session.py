"""Session settings the jobs are tuned for.

On a cluster the session comes from the platform; :func:`tune` only sets what
the plans rely on for speed and robustness and never touches correctness:
AQE (runtime re-planning, partition coalescing by size, skew-join splitting),
UTC as the session zone so date literals render the same everywhere, and enough
shuffle partitions for the cluster. AQE can merge small shuffle partitions but
cannot split evenly large ones, so the initial count is sized to the cluster
(three per core) and coalesced down to the advisory size at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.session.timeZone": "UTC",
}


DEFAULT_SHUFFLE_PARTITIONS = "200"


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`SETTINGS` to a running session, and raise the shuffle
    partition count from Spark's default to three per core of the cluster.
    A count set explicitly by the platform is left alone."""
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    current = spark.conf.get("spark.sql.shuffle.partitions", DEFAULT_SHUFFLE_PARTITIONS)
    if current == DEFAULT_SHUFFLE_PARTITIONS:
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set("spark.sql.shuffle.partitions", str(max(200, 3 * cores)))
    return spark


def local_session(cores: int = 8, app: str = "tierwise") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
