"""Licence detection from each file's own header or the nearest licence file in its directory hierarchy."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from hailyard.plans.lookup import lookup_join
from hailyard.plans.ordered import deduplicate_feed
from hailyard.plans.scratch import materialize

UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)*|\.lesser)?(\.(txt|md|rst))?$"
)
LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|public domain|redistribut"
)
LINE_BREAK_OUTSIDE_COMMENT = r"\n(?![ \t]*(#|//|/?\*|--|;|%))"
TERM_PATTERN = r"\p{N}++(?:\.\p{N}++)?|[\p{L}\p{N}]++"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return `doc_id, path, license, similarity, inherited_from` for each `doc_id, path, text` row.

    Licence files (LICENSE, COPYING, etc.) are compared in full with the `(license, text)` templates. In other files,
    each header is compared separately. A header is any comment block or single line, anywhere in the text, that
    contains a legal keyword. The match with the highest TF-IDF cosine similarity is used if it reaches
    `min_similarity`, with ties broken by licence name. An unmatched licence file gets NOASSERTION, so that unknown
    terms aren't mistaken for a parent directory's licence.

    A file with no match of its own inherits from the best licence file in the nearest enclosing directory that has
    one, and `inherited_from` is that file's path. If there is none, the last three columns are null. A null or empty
    text has no header, and a null path has no directory. Duplicate rows get identical results, and other columns are
    ignored.
    """
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    headers = F.filter(
        F.split("text", LINE_BREAK_OUTSIDE_COMMENT),
        lambda block: block.rlike(LEGAL_KEYWORD_PATTERN),
    )
    scanned = materialize(
        files.select("doc_id", "path", "text", path_parts.alias("steps"))
        .withColumn(
            "declares",
            F.coalesce(
                F.try_element_at("steps", F.lit(-1)).rlike(LICENSE_FILE_PATTERN),
                F.lit(False),
            ),
        )
        .select(
            "doc_id",
            "path",
            F.array_join(
                F.slice("steps", 1, F.greatest(F.size("steps") - 1, F.lit(0))), "/"
            ).alias("directory"),
            "declares",
            F.when(F.col("declares"), F.array("text"))
            .otherwise(headers)
            .alias("notices"),
        )
        .withColumn("wording", F.xxhash64("notices"))
    )
    notices = deduplicate_feed(scanned.select("wording", "notices"), "wording").select(
        "wording", F.explode("notices").alias("text")
    )
    matches = _best_matches(notices, templates, min_similarity)
    tagged = lookup_join(scanned.drop("notices"), matches, "wording", spread_by="path")
    tagged = materialize(
        tagged.withColumn(
            "license", F.coalesce("license", F.when(F.col("declares"), UNRECOGNISED))
        )
    )

    inherits = F.isnull("license")
    return lookup_join(
        tagged, _find_nearest_license_files(tagged), "directory", spread_by="doc_id"
    ).select(
        "doc_id",
        "path",
        F.coalesce("license", "above.license").alias("license"),
        F.when(inherits, F.col("above.similarity"))
        .otherwise(F.col("similarity"))
        .alias("similarity"),
        F.when(inherits, F.col("above.path")).alias("inherited_from"),
    )


def _match_sort_key(*extra_columns: str) -> Column:
    """Build a struct sort key that orders the best match first."""
    is_fallback = (
        F.col("license").isin(ALL_RIGHTS_RESERVED, UNRECOGNISED).alias("is_fallback")
    )
    return F.struct(
        is_fallback,
        (-F.zeroifnull("similarity")).alias("distance"),
        "license",
        "similarity",
        *extra_columns
    )


def _best_matches(
    notices: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best `wording, license, similarity` row for each `wording` with a notice that matches a template."""
    columns = [
        pa.array([template[i] for template in templates], pa.string()) for i in (0, 1)
    ]
    template_texts = notices.sparkSession.createDataFrame(
        pa.table(columns, ["license", "text"])
    )
    weights = materialize(
        _tf_idf(notices.select("text").union(template_texts.select("text")))
    )
    norms = weights.groupBy("notice").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )

    # Both broadcasts are bounded in size: one row per template, and one row per template term.
    template_licenses = template_texts.select(
        F.xxhash64("text").alias("notice"), "license"
    ).distinct()
    vectors = weights.join(F.broadcast(template_licenses), "notice").join(
        norms, "notice"
    )
    vectors = vectors.select(
        "term",
        F.col("notice").alias("template"),
        "license",
        F.expr("weight / length").alias("axis"),
    )
    similarities = (
        weights.join(F.broadcast(vectors), "term")
        .groupBy("notice", "template", "license")
        .agg(F.sum(F.col("weight") * F.col("axis")).alias("product"))
        .join(norms, "notice")
        .select(
            "notice",
            "license",
            F.round(F.col("product") / F.col("length"), 9).alias("similarity"),
        )
        .filter(F.col("similarity") >= min_similarity)
    )
    best = materialize(
        similarities.groupBy("notice").agg(F.min(_match_sort_key()).alias("best"))
    )
    matched = lookup_join(
        notices.select("wording", F.xxhash64("text").alias("notice")),
        best,
        "notice",
        "inner",
        spread_by="wording",
    )
    best_per_wording = matched.groupBy("wording").agg(F.min("best").alias("best"))
    return best_per_wording.select("wording", "best.license", "best.similarity")


def _tf_idf(texts: DataFrame) -> DataFrame:
    """Return unigram and bigram TF-IDF weights as `notice, term, weight`, computed over the distinct texts."""
    words = F.col("words")
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    term_counts = materialize(
        deduplicate_feed(texts.withColumn("notice", F.xxhash64("text")), "notice")
        .withColumn(
            "words", F.regexp_extract_all(F.lower("text"), F.lit(TERM_PATTERN), 0)
        )
        .select(
            "notice", F.explode(F.concat(words, F.array_compact(bigrams))).alias("term")
        )
        .groupBy("notice", F.xxhash64("term").alias("term"))
        .count()
    )
    num_notices = term_counts.select("notice").distinct().count()
    idf = term_counts.groupBy("term").agg(
        (1 + F.log((1 + num_notices) / (1 + F.count("*")))).alias("idf")
    )
    weighted = lookup_join(term_counts, idf, "term", "inner", spread_by="notice")
    return weighted.select(
        "notice", "term", ((1 + F.log("count")) * F.col("idf")).alias("weight")
    )


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Return `directory, above`, where `above` is the nearest licence file in the directory or its ancestors.

    Ancestors are expanded per directory rather than per file.
    """
    license_files = files.filter("declares").groupBy(
        F.col("directory").alias("ancestor")
    )
    license_files = license_files.agg(F.min(_match_sort_key("path")).alias("above"))
    ancestors = (
        materialize(files.select("directory").dropna().distinct())
        .withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.size(F.split("directory", "/"))))
        )
        .withColumn("ancestor", F.expr("substring_index(directory, '/', depth)"))
    )
    candidates = lookup_join(
        ancestors, license_files, "ancestor", "inner", spread_by="directory"
    )
    return candidates.groupBy("directory").agg(
        F.max_by("above", "depth").alias("above")
    )
