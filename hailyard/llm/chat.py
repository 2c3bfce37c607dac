"""Format conversations for training with a loss mask, and verify that the formatting round-trips."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hailyard.llm.templates import ChatTemplate, RenderBuffer, unescape
from hailyard.plans.ordered import preceding_max, row_number, with_window_measures

INSTRUCTION_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[SAYS]",
    "[/ROLE]",
)
INSTRUCTION_TEMPLATE_SOURCE = """
{{- bos_token }}
{%- for message in messages %}
    {%- if message.role == 'user' %}[INST]{{ message.text }}[/INST]
    {%- elif message.role == 'assistant' %}[REPLY]{% generation %}{{ message.text }}{% endgeneration %}{{ eos_token }}
    {%- else %}[ROLE]{{ message.role }}[SAYS]{{ message.text }}[/ROLE]
    {%- endif %}
{%- endfor %}
{%- if add_generation_prompt %}[REPLY]{% endif -%}
"""
INSTRUCTION_TURN_PATTERN = re.compile(
    r"\[INST](?P<user>.*?)\[/INST]|\[REPLY](?P<assistant>.*?)</s>|\[ROLE](?P<role>.*?)\[SAYS](?P<other>.*?)\[/ROLE]",
    re.S,
)

FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
ROWS_PER_BATCH = 1000
CHARS_PER_BATCH = 2**23


def instruction_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Return the default template. Only assistant text counts towards the loss, and any role can be parsed back."""
    constants = {
        "bos_token": "<s>",
        "eos_token": "</s>",
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatTemplate(
        INSTRUCTION_TEMPLATE_SOURCE, INSTRUCTION_CONTROL_TOKENS, **constants
    )


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and original text of each turn rendered by `instruction_template`."""
    for turn in INSTRUCTION_TURN_PATTERN.finditer(text):
        yield (
            turn.lastgroup if turn["role"] is None else unescape(turn["role"])
        ), unescape(turn[turn.lastgroup])


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate | None = None, part_chars: int = 2**22
) -> DataFrame:
    """Render `conv_id, turn, role, text` rows into `conv_id, first_turn, is_whole, text, loss_spans`.

    `loss_spans` are the half-open code point ranges that the template marks as generation. Each conversation produces
    one row, unless it exceeds `part_chars` or is a large enough share of the table to span several tasks. It is then
    split at turn boundaries, and concatenating the parts in `first_turn` order gives the full text.

    Turns are ordered by `turn`, nulls last, with ties broken by a content hash. Duplicate rows are kept as turns. A
    null role or text is treated as empty, and rows with a null id form one conversation. Other columns are ignored.
    """
    template = template or instruction_template()

    def render_parts(rows: Iterable[dict]) -> Iterator[dict]:
        for _, consecutive_turns in groupby(
            enumerate(rows),
            lambda pair: (pair[1]["conv_id"], pair[1]["number"] - pair[0]),
        ):
            buffer, first_turn = RenderBuffer(), None
            for _, row in consecutive_turns:
                if buffer.length >= part_chars:
                    yield _build_part_row(row["conv_id"], first_turn, False, buffer)
                    buffer, first_turn = RenderBuffer(), None
                first_turn = row["number"] if first_turn is None else first_turn
                template.write(
                    buffer,
                    row["role"] or "",
                    row["text"] or "",
                    row["number"],
                    row["of"],
                )
            yield _build_part_row(
                row["conv_id"],
                first_turn,
                first_turn == 0 and row["number"] == row["of"] - 1,
                buffer,
            )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(render_parts(_iter_rows(batches)), FORMATTED_SCHEMA)

    return _number_turns(turns_df).mapInArrow(
        render_batches, from_arrow_schema(FORMATTED_SCHEMA)
    )


def conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse conversations rendered with the default template, and compute digests to reconcile against the source.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_chars` and `loss_sha256` cover
    the unescaped text in the loss spans. Hashing is sequential, so the parts of a split conversation are streamed
    through a single task, one at a time. Unsplit conversations are not shuffled again.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                _build_digest_row(*group)
                for group in groupby(_iter_rows(batches), itemgetter("conv_id"))
            ),
            DIGEST_SCHEMA,
        )

    split_df = (
        formatted_df.where(~F.col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    schema = from_arrow_schema(DIGEST_SCHEMA)
    return (
        formatted_df.where("is_whole")
        .mapInArrow(compute_digests, schema)
        .union(split_df.mapInArrow(compute_digests, schema))
    )


def _number_turns(turns_df: DataFrame) -> DataFrame:
    """Sort turns and add their index (`number`) and the conversation's turn count (`of`), filled from a header row."""
    turns_df = turns_df.select(F.col("conv_id").cast("bigint"), "turn", "role", "text")
    headers_df = turns_df.groupBy("conv_id").agg(F.count("*").alias("turns"))
    combined_df = turns_df.unionByName(
        headers_df, allowMissingColumns=True
    ).withColumns(
        {"unnamed": F.isnull("conv_id"), "name": F.coalesce("conv_id", F.lit(0))}
    )
    sort_keys = [
        F.isnull("turns"),
        F.isnull("turn"),
        "turn",
        F.xxhash64("role", F.lit(0), "text"),
    ]
    return (
        with_window_measures(
            combined_df,
            sort_keys,
            per=["unnamed", "name"],
            place=row_number(),
            of=preceding_max("turns"),
        )
        .where(F.isnull("turns"))
        .select("conv_id", (F.col("place") - 2).alias("number"), "of", "role", "text")
        .sortWithinPartitions("conv_id", "number")
    )


def _build_part_row(
    conv_id: int | None, first_turn: int, is_whole: bool, buffer: RenderBuffer
) -> dict:
    return dict(
        zip(
            FORMATTED_SCHEMA.names,
            (conv_id, first_turn, is_whole, buffer.text, buffer.spans),
        )
    )


def _build_digest_row(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(DIGEST_SCHEMA.names, values))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch_rows, batch_chars = [], 0
    for row in rows:
        batch_rows.append(row)
        batch_chars += len(row.get("text", ""))
        if len(batch_rows) == ROWS_PER_BATCH or batch_chars >= CHARS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch_rows, schema)
            batch_rows, batch_chars = [], 0
    yield pa.RecordBatch.from_pylist(batch_rows, schema)
