"""Helpers for reading file streams and writing micro-batches to a warehouse exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hailyard.sources.schemas import SCHEMAS
from hailyard.sources.warehouse import Run, Warehouse

# By default, Spark silently skips files that are more than a week older than the newest file it has read.
MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession, name: str, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the declared schema of table or feed `name`."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[Run, DataFrame], object],
) -> DataStreamWriter:
    """Call `process_batch` on each micro-batch, in a run labelled with the batch id.

    On restart, Spark replays the unfinished batch with the same id, so its run only completes the missing writes.
    The checkpoint is stored in the warehouse, since neither is valid without the other.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(warehouse.run(f"{job_name}-{batch_id}"), batch)

    checkpoint_dir = f"{warehouse.folder.path}/_streams/{job_name}"
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        run_batch
    )


def append_deduplicated(
    stream: DataFrame, warehouse: Warehouse, table: str, key: str
) -> DataStreamWriter:
    """Append rows deduplicated by `key`, no matter how late a duplicate arrives.

    Keys are checked against the target table, which avoids unbounded streaming state.
    """
    return foreach_batch(
        stream,
        warehouse,
        table,
        lambda run, batch: run.append(table, run.unseen(table, batch, key)),
    )


def upsert_totals(run: Run, table: str, increments: DataFrame) -> None:
    """Add increments to a table of running totals keyed by its first column, upserting only the affected rows."""
    key, *sum_fields = increments.schema.fields

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(key.name).agg(
            *(
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in sum_fields
            )
        )

    totals = sum_by_key(increments)
    if table in run:
        totals = sum_by_key(
            totals.unionByName(run[table].join(totals, key.name, "left_semi"))
        )
    run.upsert(table, totals)


def process_available(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
