"""Read tables by name."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hailyard.sources.schemas import SCHEMAS


class Tables(Protocol):
    """Table lookup by name, as provided by a `TableFolder`, a warehouse, a run or a plain dict of DataFrames."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class TableFolder:
    """A folder with one Parquet file or folder `<name>.parquet` per table and feed, read with its declared schema."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a single table from a table folder."""
    return TableFolder(spark, folder)[name]


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. Unlike one from `createDataFrame`, it starts no Python workers when evaluated."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    )
