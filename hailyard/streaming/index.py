"""Registry of streaming jobs by name, with their sources and result readers."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hailyard.session import with_settings
from hailyard.sources.files import Folder
from hailyard.sources.tables import TableFolder
from hailyard.sources.warehouse import REPLACE, Warehouse
from hailyard.streaming import changes, ratings, trips
from hailyard.streaming.batches import process_available, read_stream

# Keep backfill chunks small so that each batch has enough files for all tasks.
ROWS_PER_CHUNK = 100_000


@dataclass(frozen=True)
class Stream:
    """A streaming `job`, its `source` table or feed, and a function that reads its `result` from the warehouse."""

    job: Callable[[DataFrame, Warehouse], DataStreamWriter]
    source: str
    result: Callable[[Warehouse], DataFrame]
    columns: Sequence[str] = ("*",)
    settings: Mapping[str, str] = field(default_factory=dict)

    def watch(
        self, input_dir: str, warehouse: Warehouse, files_per_batch: int | None = None
    ) -> DataStreamWriter:
        """Build the job's writer for Parquet files arriving in `input_dir`. The caller sets a trigger and starts it."""
        session = with_settings(warehouse.spark, self.settings)
        return self.job(
            read_stream(session, self.source, input_dir, files_per_batch).select(
                *self.columns
            ),
            warehouse,
        )

    def backfill(
        self, folder: str, warehouse: Warehouse, batches: int = 3
    ) -> DataFrame:
        """Process the entire source from a table folder in roughly `batches` micro-batches and return the result.

        A table with enough files is read in place. Otherwise it is first split into chunks, which are persisted in the
        warehouse so that an interrupted backfill can resume with the same files.
        """
        tables = TableFolder(warehouse.spark, folder)
        df = tables[self.source].select(*self.columns)
        input_dir = tables.location(self.source)
        files = df.inputFiles()
        if len(files) < batches:
            writer = df.write.option(
                "maxRecordsPerFile", min(ceil(df.count() / batches), ROWS_PER_CHUNK)
            )
            input_dir = warehouse.commit(
                f"{self.job.__name__}_pieces", REPLACE, "backfill", writer.parquet
            ).path
            files = Folder(warehouse.spark, input_dir).find("part-*")
        process_available(self.watch(input_dir, warehouse, ceil(len(files) / batches)))
        return self.result(warehouse)


STREAMS = {
    stream.job.__name__: stream
    for stream in (
        Stream(trips.validate_trip_stream, "trip_intake", trips.validated_trips),
        Stream(
            trips.daily_revenue_stream,
            "trips",
            itemgetter(trips.LIVE_DAILY_REVENUE),
            columns=("start_ts", "final_fare", "status"),
            # Spark commits one state store per shuffle partition in every batch, and this state is one row per day.
            settings={"spark.sql.shuffle.partitions": "4"},
        ),
        Stream(
            trips.demand_features_stream,
            "trips",
            trips.live_demand_features,
            columns=("trip_id", "vehicle_id", "start_ts", "final_fare", "status"),
        ),
        Stream(changes.audit_fare_stream, "trip_changes", changes.audited_changes),
        Stream(
            changes.price_trip_stream, "trip_changes", itemgetter(changes.PRICED_TRIPS)
        ),
        Stream(
            changes.speed_alert_stream, "trip_changes", itemgetter(changes.SPEED_ALERTS)
        ),
        Stream(changes.upsert_trip_stream, "trip_changes", changes.versioned_trips),
        Stream(
            ratings.driver_rating_stream,
            "rating_intake",
            ratings.live_driver_ratings,
            columns=("intake_id", "trip_id", "score"),
        ),
    )
}
