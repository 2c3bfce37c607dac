"""Mutable Parquet tables with atomic, idempotent writes.

Plain Parquet has no updates or transactions, so every write goes to a new folder under `<root>/<table>/<run label>`
and is committed once its versioned marker file exists. Nothing is overwritten or deleted: readers never see partial
writes, and uncommitted output from interrupted jobs is ignored. Markers are stored in nested folders of at most 32
entries, and appends and upserts are compacted as they accumulate, so reads and writes list and open few folders
regardless of history length.

A job executes within a `Run`. It reads the tables as of before that run and writes each table at most once, so a retry
under the same label only completes the missing writes. Only one run may write to a table at a time, and an interrupted
run must be completed before the next one starts.
"""

import logging
import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import cache, partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hailyard.plans.combine import run_concurrently
from hailyard.plans.lookup import prefilter_by_keys
from hailyard.plans.ordered import first_per_key, deduplicate_feed
from hailyard.sources.files import Folder
from hailyard.sources.layout import (
    PARTITION_COLUMNS,
    STORED_SCHEMAS,
    with_partition_column,
)
from hailyard.sources.schemas import TABLES
from hailyard.sources.tables import Tables, empty_dataframe

log = logging.getLogger(__name__)

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
MARKERS = ".committed"
MARKERS_PER_FOLDER = (32**3, 32**2, 32)
INITIAL = "initial"

# Tiered compaction threshold: this many appends and upserts at one level are merged into one write at the next level.
FOLD_AFTER = 16

# Optional boolean tombstone column on upserted rows: true deletes the row's key from the table.
REMOVED = "_removed"


class ConcurrentWriteError(RuntimeError):
    """Raised when another run modifies a table during a write. The write is not committed."""


@dataclass(frozen=True)
class Write:
    """Metadata for one write. `base` is its parent version (0 if none) and `folds` is its compaction level."""

    number: int
    base: int
    folds: int
    mode: str
    label: str
    table_folder: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}.{self.base}.{self.folds}.{self.mode}.{self.label}"

    @property
    def path(self) -> str:
        return f"{self.table_folder}/{self.label}/{self.name}"


def _marker_folder(name: str, version: int) -> str:
    return "/".join(
        [
            name,
            MARKERS,
            *(f"{version - version % size:010d}" for size in MARKERS_PER_FOLDER),
        ]
    )


class Warehouse:
    """The tables stored under `root`. Core tables listed in `sourced` fall back to `source` until first written."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: Tables | None = None,
        sourced: Collection[str] = TABLES,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._source = source
        self._sourced = () if source is None else sourced
        self._schemas = dict(STORED_SCHEMAS)

    def run(self, label: str) -> "Run":
        if not re.fullmatch(r"[A-Za-z0-9_-]+", label) or label == INITIAL:
            raise ValueError(
                f"A run label is made of letters, digits, '_' and '-', and isn't {INITIAL!r}: {label!r}"
            )
        return Run(self, label)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def has(self, name: str, before: str | None = None) -> bool:
        return name in self._sourced or bool(self._last_number(name, before))

    def _parsed(self, name: str, entry: str) -> Write:
        *numeric_parts, mode, label = entry.split(".")
        return Write(
            *map(int, numeric_parts), mode, label, f"{self.folder.path}/{name}"
        )

    def _attempts(self, name: str, label: str) -> list[Write]:
        return [
            self._parsed(name, entry) for entry in self.folder.names(f"{name}/{label}")
        ]

    def write_by(self, name: str, label: str) -> Write | None:
        """Return the write committed by the run with this label, or None."""
        for last_attempt in self._attempts(name, label)[-1:]:
            if self.folder.exists(
                f"{_marker_folder(name, last_attempt.number)}/{last_attempt.name}"
            ):
                return last_attempt
        return None

    def _last_number(self, name: str, before: str | None = None) -> int:
        def find_max(path: str) -> int:
            entries = reversed(self.folder.names(path))
            versions = (
                (
                    int(entry.split(".")[0])
                    if "." in entry
                    else find_max(f"{path}/{entry}")
                )
                for entry in entries
            )
            return next(filter(None, versions), 0)

        run_write = before and self.write_by(name, before)
        return run_write.base if run_write else find_max(f"{name}/{MARKERS}")

    def writes(self, name: str, before: str | None = None) -> list[Write]:
        """Return the writes that make up a table, oldest first, either now or before the run labelled `before`."""
        history, version, list_dir = (
            [],
            self._last_number(name, before),
            cache(self.folder.names),
        )
        while version:
            (marker,) = (
                file
                for file in list_dir(_marker_folder(name, version))
                if file.startswith(f"{version:010d}")
            )
            history.append(self._parsed(name, marker))
            version = 0 if history[-1].mode == REPLACE else history[-1].base
        return history[::-1]

    def read(self, name: str, before: str | None = None) -> DataFrame:
        """Read a table's current state, or its state before the run labelled `before`. The audit trail starts empty."""
        writes = self.writes(name, before)
        if not writes:
            if name in self._sourced:
                return with_partition_column(name, self._source[name])
            if name == "fare_audit":
                return empty_dataframe(self.spark, STORED_SCHEMAS[name])
            raise KeyError(f"There is no table {name} in {self.folder.path}")
        base_writes = list(takewhile(lambda write: write.mode != UPSERT, writes))
        df = self.rows_of(name, base_writes)
        if len(base_writes) == len(writes):
            return df
        # Deduplicate only the upserted rows; the large base data just needs an anti join on their keys.
        key = df.columns[0]
        upserts = writes[len(base_writes) :]
        latest_df = (
            self._newest_rows(name, upserts, df)
            .filter(~F.col(REMOVED).eqNullSafe(True))
            .select(df.columns)
        )
        return df.join(
            self.rows_of(name, upserts, df.schema).select(key), key, "left_anti"
        ).unionByName(latest_df)

    def rows_of(
        self, name: str, writes: list[Write], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self._schemas.get(name)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.option("ignoreInvalidPartitionPaths", True).parquet(
            *(write.path for write in writes)
        )

    def _newest_rows(
        self, name: str, upserts: list[Write], table: DataFrame
    ) -> DataFrame:
        changes = self.rows_of(
            name, upserts, table.withColumn(REMOVED, F.lit(False)).schema
        )
        subpath = F.substring_index(
            "_metadata.file_path", "/", -2 - len(PARTITION_COLUMNS.get(name, ()))
        )
        return first_per_key(
            changes.withColumn("_write", subpath), table.columns[0], F.desc("_write")
        ).drop("_write")

    def commit(
        self,
        name: str,
        mode: str,
        label: str,
        write_fn: Callable[[str], None],
        over: Write | None = None,
    ) -> Write:
        """Call `write_fn` with a new path and commit it, unless this label has already committed to the table.

        For compaction, the new write supersedes the write `over` and all later ones.
        """
        if existing_write := self.write_by(name, label):
            log.info("Keeping %s from an earlier attempt", existing_write.path)
            return existing_write
        last_version = self._last_number(name)
        version = 1 + max(
            [last_version, *(attempt.number for attempt in self._attempts(name, label))]
        )
        base_version, compaction_level = (
            (over.base, over.folds + 1) if over else (last_version, 0)
        )
        new_write = Write(
            version,
            base_version,
            compaction_level,
            mode,
            label,
            f"{self.folder.path}/{name}",
        )
        write_fn(new_write.path)
        if self._last_number(name) != last_version:
            raise ConcurrentWriteError(
                f"Run {label} was overtaken while it wrote {name}"
            )
        self.folder.touch(f"{_marker_folder(name, version)}/{new_write.name}")
        log.info("Stored %s", new_write.path)
        return new_write

    def commit_rows(
        self,
        name: str,
        mode: str,
        label: str,
        rows: DataFrame,
        over: Write | None = None,
    ) -> DataFrame:
        rows = with_partition_column(name, rows)
        self._schemas[name] = STORED_SCHEMAS.get(name) or rows.drop(REMOVED).schema
        write_fn = partial(rows.write.parquet, partitionBy=PARTITION_COLUMNS.get(name))
        return self.rows_of(
            name, [self.commit(name, mode, label, write_fn, over)], rows.schema
        )

    def initialize(self, name: str, build_fn: Callable[[], DataFrame]) -> None:
        """Write a table's initial snapshot, unless the table already has a committed write."""
        if not self._last_number(name):
            self.commit_rows(name, REPLACE, INITIAL, build_fn())

    def fold(self, name: str) -> None:
        """Compact the latest writes while at least FOLD_AFTER share a level, sorting by key for data skipping."""
        while True:
            snapshot, *deltas = self.writes(name)
            tier = [write for write in deltas if write.folds == deltas[-1].folds]
            if len(tier) < FOLD_AFTER:
                return
            base_df = self.rows_of(name, [snapshot])
            mode = UPSERT if any(write.mode == UPSERT for write in tier) else APPEND
            df = (
                self._newest_rows(name, tier, base_df)
                if mode == UPSERT
                else self.rows_of(name, tier, base_df.schema)
            )
            sort_columns = [*PARTITION_COLUMNS.get(name, ()), base_df.columns[0]]
            df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
            self.commit_rows(name, mode, f"fold+{tier[-1].number}", df, over=tier[0])


@dataclass(frozen=True)
class Run:
    """A single job's view of a warehouse. Write methods return the written rows, read back from storage."""

    warehouse: Warehouse
    label: str

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table as it was before this run."""
        return self.warehouse.read(name, before=self.label)

    def __contains__(self, name: str) -> bool:
        return self.warehouse.has(name, before=self.label)

    def step(self, name: str) -> "Run":
        """Return a separate run for one step of a multi-step job. Writes from earlier steps are visible to it."""
        return self.warehouse.run(f"{self.label}-{name}")

    def written(self, name: str) -> DataFrame | None:
        """Return the rows committed to a table by any attempt of this run, or None if there is no such commit."""
        run_write = self.warehouse.write_by(name, self.label)
        return run_write and self.warehouse.rows_of(name, [run_write])

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        return self.warehouse.commit_rows(name, REPLACE, self.label, rows)

    def publish(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Compute and replace several tables concurrently. A retry skips tables that are already committed."""

        def write_table(name: str) -> None:
            self.replace(name, builders[name]())

        run_concurrently(
            self.spark,
            [
                partial(write_table, name)
                for name in builders
                if self.written(name) is None
            ],
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        return self._change(name, APPEND, rows)

    def journal(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Append the run's decisions to a write-ahead log. A retry returns the logged rows, even if its input grew."""
        logged_df = self.written(name)
        return self.append(name, build_fn()) if logged_df is None else logged_df

    def upsert(self, name: str, rows: DataFrame) -> DataFrame:
        """Upsert rows keyed by their first column, writing only these rows."""
        return self._change(name, UPSERT, rows)

    def _change(self, name: str, mode: str, rows: DataFrame) -> DataFrame:
        prior_writes = self.warehouse.writes(name, self.label)
        if not prior_writes and name not in self:
            if REMOVED in rows.columns:
                rows = rows.filter(~F.col(REMOVED).eqNullSafe(True)).drop(REMOVED)
            return self.replace(name, rows)
        if not prior_writes:
            self.warehouse.initialize(name, lambda: self[name])
        if len(prior_writes) > FOLD_AFTER:
            self.warehouse.fold(name)
        return self.warehouse.commit_rows(name, mode, self.label, rows)

    def compact(self, name: str) -> DataFrame:
        """Merge a table's appends and upserts into a new snapshot, so readers only need to open one folder."""
        return self.replace(name, self[name])

    def unseen(self, name: str, feed: DataFrame, key: str) -> DataFrame:
        """Deduplicate the feed and return the rows whose `key` is not yet in the table `name`."""
        deduped = deduplicate_feed(feed, key)
        if name not in self:
            return deduped
        return deduped.join(
            prefilter_by_keys(self[name].select(key), feed, key), key, "left_anti"
        ).select(feed.columns)
