"""Scratch storage for intermediate results in the shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from hailyard.session import setting
from hailyard.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hailyard-"))
    return spark.sparkContext.getCheckpointDir()


@cache
def _get_app_scratch_dir(context: SparkContext, root: str) -> str:
    dir_name = f"hailyard-{uuid.uuid4().hex}"
    Folder(context, root).make_temporary(dir_name)
    return f"{root.rstrip('/')}/{dir_name}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted when the application exits."""
    return f"{_get_app_scratch_dir(spark.sparkContext, _get_checkpoint_root(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, computing them once and truncating their lineage.

    Unlike `checkpoint()`, this allows downstream column pruning and gives Spark accurate size statistics.
    Spark cleans up the upstream shuffle files immediately.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        # Intermediate results are mostly IDs and hashes, which don't benefit from dictionary encoding.
        rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
