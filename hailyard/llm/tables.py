"""Schemas, row keys and helpers for the text corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from `corpus_dir`. The table has the columns in `SCHEMAS` and may have others."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def row_key() -> Column:
    """Return a hash of `doc_id` and `text` that distinguishes documents even when ids are null or duplicated."""
    return F.xxhash64("doc_id", "text")


def id_sort_key(*extra_cols: str) -> Column:
    """Return a sort key ordering by `doc_id` (nulls last), then `row_key`, then `extra_cols` within a document."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key", *extra_cols
    )


def unpack_with_text(df: DataFrame, struct_col: str, text: Column) -> DataFrame:
    """Flatten `struct_col`, replacing its `text` field and recomputing `n_chars` if present."""
    documents = df.select(
        F.col(struct_col).withField("text", text).alias("document")
    ).select("document.*")
    if "n_chars" in documents.columns:
        return documents.withColumn("n_chars", F.length("text").cast("bigint"))
    return documents
