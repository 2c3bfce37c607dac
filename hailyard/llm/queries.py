"""Predefined queries over a corpus directory containing the `documents`, `labels` and `embeddings` Parquet tables.

Where a query can be expressed in DuckDB SQL, `<NAME>_SQL` holds the reference query that the tests compare it with.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.llm import (
    exact_search,
    language,
    lines,
    mixing,
    near_duplicates,
    packing,
    prefix_forest,
    toxicity,
)
from hailyard.llm.tables import read
from hailyard.llm.tokens import resolve_tokenizer_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(share=1.5, max_epochs=2)
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. False for null ids, which are in no fold and never used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _sample_every_nth(step: int, vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % step == 0)


def toxicity_model(spark: SparkSession, corpus_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out one of five folds."""
    labels = read(spark, corpus_dir, "labels").filter(~_in_fold(0, 5))
    return toxicity.train_toxicity_model(read(spark, corpus_dir, "documents"), labels)


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicates.near_duplicate_groups(read(spark, corpus_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), overlaps_ AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM overlaps_ JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id)
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with one of four folds held out."""
    documents = read(spark, corpus_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = language.train_language_model(
        documents.filter(~F.col("held_out") & F.isnotnull("doc_id"))
    )
    return language.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def documents_without_repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return all documents, keeping one line from each group of duplicate or near-duplicate lines."""
    return lines.drop_repeated_lines(read(spark, corpus_dir, "documents"))


def exact_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the exact top 10 neighbours of every 100th vector, by integer-quantized inner product."""
    vectors = read(spark, corpus_dir, "embeddings")
    return exact_search.exact_top_k(
        vectors, _sample_every_nth(100, vectors), k=10, scale=1024
    )


EXACT_NEIGHBOURS_SQL = """
WITH scaled AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.components, v.components)::BIGINT AS score
    FROM scaled q JOIN scaled v ON q.vec_id % 100 = 0 AND v.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""


def approximate_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours of every 20th vector, by inner product."""
    vectors = read(spark, corpus_dir, "embeddings")
    return prefix_forest.approximate_neighbours(
        vectors, _sample_every_nth(20, vectors), k=20
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.pack_documents(
        read(spark, corpus_dir, "documents"),
        resolve_tokenizer_path(VOCABULARY_FILE),
        END_OF_DOCUMENT_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the size of the corpus."""
    documents = read(spark, corpus_dir, "documents")
    plan = mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS), MIX_CONFIG
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity, using a model trained with one of five label folds held out."""
    scored = toxicity.score_toxicity(
        read(spark, corpus_dir, "documents"), toxicity_model(spark, corpus_dir)
    )
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )
