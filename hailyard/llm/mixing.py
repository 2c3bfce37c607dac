"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size blocks. Uses only DataFrame functions.

The word budget is measured in blocks. Blocks are apportioned to sources by target, then to each source's shards by
size. Within a shard, documents are concatenated in a seeded order and treated as a circular buffer, and the quota is
read as a contiguous range from a seeded start block. As a result, no word is repeated until every word in the shard
has been sampled, and at most two documents per shard are split.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailyard.llm.tables import unpack_with_text
from hailyard.plans.lookup import lookup_join
from hailyard.plans.ordered import row_number, running_sum, with_window_measures
from hailyard.plans.scratch import materialize

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


@dataclass(frozen=True)
class MixConfig:
    """Settings to sample `share` times the corpus word count, with at most `max_epochs` passes over any source."""

    share: float = 1.0
    max_epochs: int = 1
    block_words: int = 16
    shard_documents: int = 1024
    seed: int = 0


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return `source, weight`, cycling through `pattern` over the sources in code point order, nulls last."""
    sources = materialize(documents.select("source").distinct())
    pattern_index = ((F.col("place") - 1) % len(pattern)).cast("int")
    weight = F.lit([float(weight) for weight in pattern])[pattern_index]
    return with_window_measures(sources, [_source_key()], place=row_number()).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's sampling plan: `doc_id, source, size, source_size, target, taken, spans`, measured in words.

    The word budget is split across sources by their `weight` in `weights`. Each target is capped at its source's
    limit, and the excess is redistributed to the other sources. `spans` holds the `start` and `length` of each range
    sampled from the document, including repeats, and `taken` is their total length. The plan is deterministic for the
    same rows and seed.

    Null or blank text has size 0. A null source is treated as a regular source, and sources without a positive weight
    are not sampled. Duplicate rows and rows with a null id count as separate documents. Other columns are ignored.
    """
    return _build_plan(documents, weights, config).drop("draw")


def mix_documents(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row of `documents` per span in `plan_mix`, so an input row may appear zero or more times.

    If a span covers only part of a document, `text` is sliced to those words and `n_chars` is updated. All other
    columns pass through unchanged.
    """
    # Rows with the same id, source and text share a sampling hash, so number them to keep the plan join one-to-one.
    duplicate_index = F.row_number().over(Window.partitionBy("draw").orderBy("draw"))
    plans = (
        _build_plan(documents, weights, config)
        .filter(F.col("taken") > 0)
        .select("draw", "size", "spans")
    )
    rows = documents.select(
        _sampling_hash(config), F.struct("*").alias("document")
    ).withColumn("twin", duplicate_index)
    rows = rows.join(
        plans.withColumn("twin", duplicate_index), ["draw", "twin"]
    ).select("document", "size", F.inline("spans"))
    text = F.col("document.text")
    words = F.regexp_extract_all(text, F.lit(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0)
    span_text = F.array_join(
        F.slice(words, (F.col("start") + 1).cast("int"), F.col("length").cast("int")),
        "",
    )
    return unpack_with_text(
        rows,
        "document",
        F.when(F.col("length") == F.col("size"), text).otherwise(span_text),
    )


def apportion(parties: DataFrame, party_col: str, per: Sequence[str] = ()) -> DataFrame:
    """Return the seats `won` by each party with votes, awarding each seat to the highest quotient votes / (2s + 1).

    Each input row holds a party's `votes`, plus the `seats`, `all_votes` and number of `parties` in its `per` group.
    Ties go to the party that sorts first. Every party ends within half a seat of its proportional share of a total in
    the range `seats` +/- `parties` / 2, so only quotients within those bounds are generated, regardless of seat count.
    """
    vote_share = F.col("votes") / F.col("all_votes")
    margin = F.col("parties") / 2
    min_seats = F.greatest(
        F.floor(vote_share * (F.col("seats") - margin) - 0.5), F.lit(0)
    )
    max_seats = F.ceil(vote_share * (F.col("seats") + margin) + 0.5)
    is_guaranteed = F.col("step") == 0
    candidate_seats = (
        parties.filter(F.col("votes") > 0)
        .select(
            "*", F.posexplode(F.sequence(min_seats, max_seats)).alias("step", "seat")
        )
        .select(
            *per,
            party_col,
            "seats",
            F.when(is_guaranteed, F.col("seat")).otherwise(1).alias("claimed"),
            F.when(~is_guaranteed, F.col("votes") / (2 * F.col("seat") - 1)).alias(
                "quotient"
            ),
        )
    )
    ranked = with_window_measures(
        candidate_seats,
        [-F.col("quotient"), party_col],
        per,
        given=running_sum("claimed"),
    )
    seats_won = F.when(F.col("given") <= F.col("seats"), F.col("claimed")).otherwise(0)
    return ranked.groupBy(*per, party_col).agg(F.sum(seats_won).alias("won"))


def _source_key() -> Column:
    """Return a non-null join key for `source` that preserves its sort order, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))


def _sampling_hash(config: MixConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), "doc_id", _source_key(), "text").alias("draw")


def _build_plan(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    word_count = (
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = materialize(
        documents.select(
            "doc_id",
            "source",
            _source_key().alias("key"),
            word_count,
            _sampling_hash(config),
        )
    )
    source_quotas = materialize(_source_quotas(doc_sizes, weights, config))

    sharded = lookup_join(
        doc_sizes, source_quotas, "key", "inner", spread_by="draw"
    ).withColumn("shard", F.pmod("draw", "shards"))
    shard_stats = sharded.groupBy("key", "shard").agg(
        F.sum("size").alias("votes"),
        F.max("source_size").alias("all_votes"),
        F.max("shards").alias("parties"),
        F.max("blocks").alias("seats"),
    )
    shard_quotas = apportion(materialize(shard_stats), "shard", per=["key"])

    shard_window = Window.partitionBy("key", "shard").orderBy("draw")
    with_offsets = sharded.withColumns(
        {
            "ring": F.sum("size").over(
                shard_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "before": F.sum("size").over(
                shard_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - F.col("size"),
        }
    )
    sampled_words = F.aggregate(
        "spans", F.lit(0).cast("bigint"), lambda acc, span: acc + span["length"]
    )
    return (
        with_offsets.join(shard_quotas, ["key", "shard"], "left")
        .withColumn("spans", _sampled_spans(config))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "spans",
            "draw",
        )
    )


def _source_quotas(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return `key, source_size, shards, target, blocks` for each source."""
    weights = weights.filter(F.col("weight") > 0).groupBy(_source_key().alias("key"))
    sources = materialize(
        doc_sizes.groupBy("key")
        .agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("*") / config.shard_documents).alias("shards"),
        )
        .join(
            weights.agg(F.max("weight").cast("double").alias("weight")), "key", "left"
        )
        .withColumn(
            "limit",
            F.when(
                F.isnotnull("weight"), F.col("source_size") * config.max_epochs
            ).otherwise(0),
        )
    )
    totals = (F.zeroifnull(F.sum(name)) for name in ("source_size", "limit", "weight"))
    num_sources, total_words, total_limit, total_weight = sources.agg(
        F.count("*"), *totals
    ).first()
    word_budget = float(min(config.share * total_words, total_limit))

    # Water-filling: compute words per unit weight assuming all earlier sources are capped. The maximum is the solution.
    weighted = sources.dropna(subset="weight")
    cumulative = with_window_measures(
        weighted,
        [F.expr("limit / weight"), "key"],
        full=running_sum("limit"),
        gone=running_sum("weight"),
    )
    remaining_weight = F.greatest(total_weight - F.col("gone"), F.lit(0)) + F.col(
        "weight"
    )
    words_per_weight = (
        cumulative.agg(
            F.max((word_budget - (F.col("full") - F.col("limit"))) / remaining_weight)
        ).first()[0]
        or 0.0
    )

    targets = sources.withColumn(
        "target",
        F.least(F.col("limit").cast("double"), words_per_weight * F.col("weight")),
    )
    group_totals = {
        "all_votes": word_budget,
        "parties": num_sources,
        "seats": round(word_budget / config.block_words),
    }
    parties = targets.withColumns(
        {
            "votes": F.col("target"),
            **{name: F.lit(value) for name, value in group_totals.items()},
        }
    )
    return targets.join(apportion(parties, "key"), "key", "left").select(
        "key", "source_size", "shards", "target", F.zeroifnull("won").alias("blocks")
    )


def _sampled_spans(config: MixConfig) -> Column:
    """Return the spans where the shard's sampled range overlaps the document, at most one per pass over the shard."""
    num_blocks = F.greatest(F.ceil(F.col("ring") / config.block_words), F.lit(1))
    range_start = (
        F.pmod(F.xxhash64(F.lit(config.seed), "key", "shard"), num_blocks)
        * config.block_words
    )
    range_end = range_start + F.least(
        F.zeroifnull("won") * config.block_words, F.col("ring") * config.max_epochs
    )

    def compute_span(pass_index: Column) -> Column:
        doc_offset = F.col("before") + pass_index * F.col("ring")
        start = F.greatest(range_start - doc_offset, F.lit(0))
        end = F.least(range_end - doc_offset, F.col("size"))
        return F.struct(start.alias("start"), (end - start).alias("length"))

    pass_indices = F.sequence(F.lit(0), F.lit(config.max_epochs))
    return F.filter(
        F.transform(pass_indices, compute_span), lambda span: span["length"] > 0
    )
