"""Helpers for building small test corpora. All words, insults and chat turns in them are synthetic."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailyard.llm.tables import SCHEMAS

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """
    item root place first row_key bucket buckets content line line_no lines gone document size key draw twin shard block
    spans start length pool fold slot toxic score rank id vector number of name turns steps license wording count
""".split()


def arrow_table(name, rows):
    """Build an Arrow table from tuples in schema order. Omitted trailing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(name, name)))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows))


def make_documents(spark, texts):
    return table(spark, "documents", enumerate(texts))


def with_clashing_columns(rows):
    return rows.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in [*COLLIDING_COLUMN_NAMES, "a.b"]
            if name not in rows.columns
        ),
    )


def random_words(rng: Random, count, letters="abcdefghijklmnopqrstuvwxyzé"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(rng: Random, count, **options):
    return " ".join(random_words(rng, count, **options))


def brute_force_components(items, is_linked):
    """Return the smallest index in each item's connected component, using pairwise comparison."""
    roots = list(range(len(items)))
    for i, item in enumerate(items):
        for j in range(i):
            if roots[j] != roots[i] and is_linked(items[j], item):
                low, high = sorted((roots[j], roots[i]))
                roots = [low if root == high else root for root in roots]
    return roots


def is_similar(left, right, threshold_percent):
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def run_reference_sql(data_dir, sql):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql).to_arrow_table()
