"""Cluster parallelism and DataFrame size estimates used to choose an execution plan."""

from pyspark.sql import DataFrame, SparkSession


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the initial shuffle partition count or the default parallelism, whichever is larger."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size that `explain("cost")` shows is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def bytes_per_scan_task(spark: SparkSession) -> int:
    """`spark.sql.files.maxPartitionBytes` as a number."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
