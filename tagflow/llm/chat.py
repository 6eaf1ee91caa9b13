r"""Format conversations for supervised fine-tuning using only native Spark expressions.

A message is `<|im_start|>role\ntext<|im_end|>\n`. Consecutive turns with the same role are merged
into one message, delimited by `<|im_sep|>` so that the individual turns can be recovered.

Within a role or text, a `<` followed by `|` or `\` is escaped by inserting a `\` after it. Text can
therefore never contain a control token, and removing the `\` restores the original. A newline in a
role is escaped as `<\n`.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# Each aggregation step copies the accumulator array, so long arrays are processed in blocks.
_BLOCK_SIZE = 128
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"


def escape(text: Column) -> Column:
    return replace(replace(text, lit("<\\"), lit("<\\\\")), lit("<|"), lit("<\\|"))


def unescape(text: Column) -> Column:
    return replace(replace(text, lit("<\\n"), lit("\n")), lit("<\\"), lit("<"))


def format_conversations(
    turns_df: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Aggregate (conv_id, turn, role, text) into (conv_id, formatted, loss_spans) per conversation.

    `loss_spans` holds the zero-based `start` and the `length`, in UTF-8 bytes, of every text from
    `trained_role`, excluding control tokens.

    Each conversation must fit in a single column value. For conversations that may not, set
    `turns_per_part` to emit one row per range of that many turn numbers, indexed by `part`.

    Null roles and texts are treated as empty strings. Rows are ordered by turn (nulls last), then
    by role and text; duplicates are kept. Rows with a null conv_id form one conversation. Other
    columns are ignored, and empty input produces no rows.
    """
    group_keys = [col("conv_id")]
    if turns_per_part:
        group_keys.append(floor(col("turn") / turns_per_part).alias("part"))
    row = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    grouped_df = turns_df.groupBy(*group_keys).agg(
        sort_array(collect_list(row)).alias("turns")
    )
    rendered = _evaluate_once(
        _build_segments(merge_turns(col("turns")), trained_role), _render
    )
    return grouped_df.select("*", inline(array(rendered))).drop("turns")


def merge_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns into (role, texts) messages. `turns` must be non-empty."""

    def wrap_message(role: Column, texts: Column) -> Column:
        return array(struct(role.alias("role"), texts.alias("texts")))

    def append_messages(acc: Column, chunk: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        first = chunk[0]
        combined = wrap_message(first["role"], concat(last["texts"], first["texts"]))
        merged = concat(
            F.slice(acc, 1, size(acc) - 1), combined, F.slice(chunk, 2, size(chunk))
        )
        return when(last["role"] == first["role"], merged).otherwise(concat(acc, chunk))

    def merge_chunks(chunks: Column) -> Column:
        return aggregate(chunks, array().cast(_MESSAGES_TYPE), append_messages)

    chunks = transform(
        turns, lambda turn: wrap_message(turn["role"], array(turn["text"]))
    )
    for _ in range(2):
        chunks = transform(_evaluate_once(chunks, _chunk_array), merge_chunks)
    return merge_chunks(chunks)


def _build_segments(messages: Column, trained_role: str) -> Column:
    """Build one struct per turn: escaped `text`, `before` and `after` markers, `trained` flag."""

    def build_message_segments(message: Column) -> Column:
        role = replace(escape(message["role"]), lit("\n"), lit("<\\n"))
        header = concat(lit(START), role, lit("\n"))
        return transform(
            message["texts"],
            lambda text, i: struct(
                when(i == 0, header).otherwise(SEPARATOR).alias("before"),
                escape(text).alias("text"),
                when(i == size(message["texts"]) - 1, END).otherwise("").alias("after"),
                (message["role"] == trained_role).alias("trained"),
            ),
        )

    return flatten(transform(messages, build_message_segments))


def _render(segments: Column) -> Column:
    rendered = transform(segments, lambda s: concat(s["before"], s["text"], s["after"]))

    def build_span(segment: Column, offset: Column) -> Column:
        start = offset + octet_length(segment["before"])
        span = struct(
            start.alias("start"), octet_length(segment["text"]).alias("length")
        )
        return when(segment["trained"], span)

    spans = zip_with(
        segments, _offsets(transform(rendered, lambda s: octet_length(s))), build_span
    )
    return struct(
        array_join(rendered, "").alias("formatted"),
        array_compact(spans).alias("loss_spans"),
    )


def _offsets(sizes: Column) -> Column:
    """Return the exclusive prefix sum of `sizes`."""

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            F.slice(values, 1, size(values) - 1),
            array(initial).cast("array<int>"),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: a + b)
        )
        return flatten(zip_with(blocks, scan(totals, lit(0)), scan))

    return _evaluate_once(_evaluate_once(sizes, _chunk_array), scan_blocks)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its original (role, text) turns."""

    def parse_message(message: Column) -> Column:
        header = substring_index(message, "\n", 1)
        role = unescape(substr(header, lit(len(START) + 1)))
        texts = split(substr(message, length(header) + 2), re.escape(SEPARATOR))
        return transform(
            texts, lambda t: struct(role.alias("role"), unescape(t).alias("text"))
        )

    messages = array_remove(split(formatted, re.escape(END)), "")
    return flatten(transform(messages, parse_message))


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""

    def read_span(data: Column, span: Column) -> Column:
        return unescape(data.substr(span["start"] + 1, span["length"]).cast("string"))

    return _evaluate_once(
        formatted.cast("binary"),
        lambda data: transform(loss_spans, lambda s: read_span(data, s)),
    )


def _chunk_array(values: Column) -> Column:
    starts = sequence(lit(1), size(values), lit(_BLOCK_SIZE))
    return transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, even if `func` references it for every element of an array."""
    return transform(array(value), lambda x: func(x))[0]
