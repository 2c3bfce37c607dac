"""Read and write the five analyst CSV extracts: header row, all fields quoted, UTF-8 and CRLF line endings."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.plans.combine import run_concurrently
from hailyard.sources.files import Folder

# The schema of each extract, as (internal column name, Spanish CSV header, data type).
EXTRACTS = {
    "viajes_por_hora": (
        ("hour", "hora", "int"),
        ("total_trips", "total_viajes", "bigint"),
    ),
    "viajes_conductor_mes": (
        ("driver_id", "id_conductor", "bigint"),
        ("driver_name", "nombre_conductor", "string"),
        ("month", "mes", "string"),
        ("trips", "viajes", "bigint"),
    ),
    "gasto_cliente": (
        ("customer_id", "id_cliente", "bigint"),
        ("customer_name", "nombre_cliente", "string"),
        ("total_spend", "total_gastado", "decimal(18,2)"),
    ),
    "velocidad_viajes": (
        ("trip_id", "id_viaje", "bigint"),
        ("distance_km", "distancia_km", "decimal(8,2)"),
        ("duration_min", "duracion_min", "bigint"),
        ("speed_kmh", "velocidad_kmh", "double"),
    ),
    "demanda_horaria": (
        ("day", "fecha", "date"),
        ("hour", "hora", "int"),
        ("day_of_week", "dia_semana", "int"),
        ("trips", "num_viajes", "bigint"),
        ("avg_fare", "tarifa_promedio", "double"),
        ("unique_drivers", "conductores_unicos", "bigint"),
    ),
}

LINE_END = "\r\n"

# `monotonically_increasing_id` stores the row number within each partition in its lower 33 bits.
_IDS_PER_TASK = 2**33


def _may_contain_line_breaks(name: str) -> bool:
    """Return whether the extract has string columns, which can contain line breaks. The largest extracts have none."""
    return any(data_type == "string" for _, _, data_type in EXTRACTS[name])


def write_extract(rows: DataFrame, name: str, path: str) -> None:
    """Write the extract `name` to a new folder as one CSV file per task, each with a header."""
    extract_df = rows.select(
        [F.col(column).alias(header_name) for column, header_name, _ in EXTRACTS[name]]
    )
    if _may_contain_line_breaks(name):
        _write_preserving_line_breaks(extract_df, path)
    else:
        extract_df.write.csv(
            path,
            header=True,
            quoteAll=True,
            escape='"',
            lineSep=LINE_END,
            compression="none",
        )


def _quoted(column: str) -> Column:
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def _write_preserving_line_breaks(extract_df: DataFrame, path: str) -> None:
    """Write CSV as plain text, because with CRLF endings Spark's CSV writer also rewrites line breaks in values."""
    folder = Folder(extract_df.sparkSession, path)
    header = (
        ",".join(f'"{header_name}"' for header_name in extract_df.columns) + LINE_END
    )
    is_first_row = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    line = F.concat(
        F.when(is_first_row, header).otherwise(""),
        F.concat_ws(",", *map(_quoted, extract_df.columns)),
    )
    extract_df.select(line).write.option("maxRecordsPerFile", 0).text(
        path, compression="none", lineSep=LINE_END
    )

    def finalise_part_file(part_file: str) -> None:
        if not folder.size(part_file):
            folder.fill(part_file, header)
        folder.rename(part_file, part_file.removesuffix(".txt") + ".csv")

    run_concurrently(
        extract_df.sparkSession,
        [
            partial(finalise_part_file, part_file)
            for part_file in folder.find("part-*.txt")
        ],
    )


def read_extract(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the extract `name` from a file or folder with its declared schema and internal column names."""
    schema = ", ".join(
        f"{header_name} {data_type}" for _, header_name, data_type in EXTRACTS[name]
    )
    reader = spark.read.schema(schema).options(
        header=True, enforceSchema=False, mode="FAILFAST", escape='"'
    )
    if _may_contain_line_breaks(name):
        # With `multiLine`, each file is read by a single task. The other extracts' files remain splittable.
        reader = reader.options(multiLine=True, lineSep=LINE_END)
    return reader.csv(path).toDF(*(column for column, _, _ in EXTRACTS[name]))
