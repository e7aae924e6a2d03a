"""Size thresholds for choosing between a simple and a distributed execution plan.

All are regular session settings. They affect how a result is computed and the file layout of
stored tables, but never which rows the result contains.
"""

from pyspark.sql import SparkSession

TASK_ROWS_KEY = "spark.rodante.taskRows"
TASK_BYTES_KEY = "spark.rodante.taskBytes"
BROADCAST_BYTES_KEY = "spark.rodante.broadcastBytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def get_task_rows(spark: SparkSession) -> int:
    """Return the row count below which a table or key is not worth splitting across tasks."""
    return int(spark.conf.get(TASK_ROWS_KEY, "200000"))


def task_bytes(spark: SparkSession) -> int:
    """Return the target uncompressed bytes per task when sorting or aggregating a table of known size."""
    return int(spark.conf.get(TASK_BYTES_KEY, str(32 * 1024 * 1024)))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring the AQE initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get(SHUFFLE_PARTITIONS_KEY))
