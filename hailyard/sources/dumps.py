"""Read and write table dumps that use the operational database's Spanish column names and statuses."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hailyard.plans.sizing import bytes_per_scan_task
from hailyard.sources.files import Folder
from hailyard.sources.schemas import DUMP_STATUSES, TABLES, Table

# A CSV file with multiline values is read by a single task, so cap the rows per file to bound that task's work.
ROWS_PER_FILE = 2_000_000

# RFC 4180 quoting. Null is an empty field, and an empty string is a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
LINE_END = "\n"


def _get_status_translations(table: Table) -> dict[str, str]:
    """Map the table's allowed statuses to Spanish. Statuses that belong to other tables are treated as unknown."""
    return (
        {status: DUMP_STATUSES[status] for status in table["status"].allowed}
        if "status" in table.columns
        else {}
    )


def _translate_statuses(rows: DataFrame, translations: Mapping[str, str]) -> DataFrame:
    return rows.replace(dict(translations), subset=["status"]) if translations else rows


def write_dump(rows: DataFrame, name: str, path: str, file_format: str = "csv") -> None:
    """Write the rows of table `name` to a new folder as a `csv` or `parquet` dump."""
    table = TABLES[name]
    dump_df = _translate_statuses(
        rows.select(table.columns), _get_status_translations(table)
    ).toDF(*(f.dump_name for f in table.fields))
    writer = dump_df.write.format(file_format).option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    if file_format == "csv":
        writer = writer.options(
            **_CSV_OPTIONS,
            lineSep=LINE_END,
            timestampFormat=_TIMESTAMP_FORMAT,
            timestampNTZFormat=_TIMESTAMP_FORMAT,
        )
    writer.save(path)


def _is_splittable(spark: SparkSession, path: str) -> bool:
    """Return whether a file exceeds the split size and no value is multiline (no line has an odd number of quotes)."""
    if Folder(spark, path).largest_file() <= bytes_per_scan_task(spark):
        return False
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def read_table(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: str = "csv",
    line_end: str | None = LINE_END,
    null_text: str | None = None,
) -> DataFrame:
    """Read a `csv` or `parquet` dump of table `name` with its declared schema and English column names and statuses.

    Unknown statuses pass through unchanged. A mismatched header or malformed value fails the job instead of loading
    as null. Multiline values are supported when `line_end` specifies the CSV line separator. Large files are scanned
    for such values first and split across tasks if there are none. Passing None assumes there are none and accepts
    either LF or CRLF. `null_text` is the null marker used in another program's dump, such as `NULL`.
    """
    table = TABLES[name]
    schema = StructType(
        [StructField(field.dump_name, field.type) for field in table.fields]
    )
    reader = spark.read.format(file_format).schema(schema)
    if file_format == "csv":
        # Spark replaces unquoted empty fields with `nullValue`, then reads every field equal to it as null. A random
        # sentinel that never occurs in the data preserves all real strings, including empty ones.
        reader = reader.options(
            **_CSV_OPTIONS,
            nullValue=null_text or uuid.uuid4().hex,
            enforceSchema=False,
            mode="FAILFAST",
        )
        if line_end is not None and not _is_splittable(spark, path):
            reader = reader.options(multiLine=True, lineSep=line_end)
    spanish_to_english = {
        spanish: english for english, spanish in _get_status_translations(table).items()
    }
    return _translate_statuses(
        reader.load(path).toDF(*table.columns), spanish_to_english
    )
