"""A local session for tests and trials."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured like the cluster one, for tests and trials."""
    builder = (SparkSession.builder.master(f"local[{cores}]")
               .appName("spendlake")
               .config("spark.sql.shuffle.partitions", str(cores))
               .config("spark.driver.memory", "8g")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # One machine lists a date-partitioned table faster by itself
               # than through a listing job with one task per partition.
               .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
