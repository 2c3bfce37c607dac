"""Build packed training sequences from raw documents: toxicity filtering, deduplication, source mixing and packing.

Each stage takes a session, the previous stage's output and the corpus directory. Every stage except the last preserves
the `documents` schema. When run as a script, takes the corpus directory and a new output directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.llm import lines, mixing, near_duplicates, packing, toxicity
from hailyard.llm.queries import (
    END_OF_DOCUMENT_ID,
    MIX_CONFIG,
    SOURCE_WEIGHTS,
    VOCABULARY_FILE,
    toxicity_model,
)
from hailyard.llm.tables import read
from hailyard.llm.tokens import resolve_tokenizer_path
from hailyard.plans.scratch import materialize
from hailyard.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Null and empty texts are kept. If there are no labels, nothing is dropped.
    """
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, then drop any document that contains no words."""
    return lines.drop_repeated_lines(docs).filter(
        F.col("text").rlike(mixing.WORD_PATTERN)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Upsampled rows keep their id."""
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the chunks of every row, including upsampled copies, with their token ids and sequence positions."""
    return packing.pack_documents(
        docs, resolve_tokenizer_path(VOCABULARY_FILE), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each result is stored as Parquet under `spark.checkpoint.dir`."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.corpus)).write.parquet(
        args.output
    )
