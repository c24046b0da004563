"""Format conversations as chat transcripts with a loss mask, using only native Spark expressions.

The message template is ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same
role are merged into one message, delimited by ``<|im_sep|>``. In roles and texts, ``<|`` is escaped
with an extra backslash between its two characters, which prevents special token injection and
lets every input round-trip.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from framelake.llm.columns import let, text_or_empty
from framelake.operators.ranking import with_position
from framelake.scratch import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TURNS_PER_PART = 512
_ROLE_NEWLINE_TOKEN = "<|br|>"


def escape(text: Column) -> Column:
    """Escape ``<|``, ``<\\|`` and so on by adding a backslash. Other text is unchanged."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _split_at(text: Column, delimiter: str, limit: int = -1) -> Column:
    return split(text, rf"\Q{delimiter}\E", limit)


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns, already sorted, into messages of ``role`` and ``texts``."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        is_same_role = last_message["role"] == turn["role"]
        preceding = when(
            is_same_role, F.slice(messages, 1, size(messages) - 1)
        ).otherwise(messages)
        texts = when(is_same_role, array_append(last_message["texts"], turn["text"]))
        texts = texts.otherwise(array(turn["text"]))
        return array_append(
            preceding, struct(turn["role"].alias("role"), texts.alias("texts"))
        )

    empty_messages = array().cast("array<struct<role: string, texts: array<string>>>")
    return aggregate(turns, empty_messages, merge_turn)


def _header(message: Column) -> Column:
    role = replace(escape(message["role"]), lit("\n"), lit(_ROLE_NEWLINE_TOKEN))
    return concat(lit(START), role, lit("\n"))


def _with_message_prefixes(messages: Column, role_before: Column) -> Column:
    """Add each message's ``opening``: a header, or a separator if continuing the previous part."""

    def add_prefix(message: Column, index: Column) -> Column:
        is_continuation = (index == 0) & (message["role"] == role_before)
        prefix = when(is_continuation, SEPARATOR).otherwise(_header(message))
        return message.withField("opening", prefix)

    return transform(messages, add_prefix)


def _render(messages: Column, role_after: Column) -> Column:
    """Render messages as text, omitting the final ``END`` if the next part continues the message."""
    rendered_messages = transform(
        messages,
        lambda msg: concat(msg["opening"], array_join(msg["texts"], SEPARATOR)),
    )
    has_continuation = element_at(messages, -1)["role"] == role_after
    return concat(
        array_join(rendered_messages, END), when(has_continuation, "").otherwise(END)
    )


def _loss_spans(messages: Column, loss_role: str) -> Column:
    """Compute the spans of ``loss_role`` texts in the rendered messages, using only lengths."""

    def build_segments(message: Column) -> Column:
        prefix_length = length(message["opening"]) + len(END)
        return transform(
            message["texts"],
            lambda text, index: struct(
                when(index == 0, prefix_length)
                .otherwise(len(SEPARATOR))
                .alias("markup_before"),
                length(text).alias("length"),
                (message["role"] == loss_role).alias("is_target"),
            ),
        )

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["end"] + segment["markup_before"]
        span = struct(start.alias("start"), segment["length"].alias("length"))
        spans = when(segment["is_target"], array_append(acc["spans"], span))
        spans = spans.otherwise(acc["spans"])
        return struct((start + segment["length"]).alias("end"), spans.alias("spans"))

    # Prefix lengths include the preceding END. The first message has none, so start at -len(END).
    empty_spans = array().cast("array<struct<start: int, length: int>>")
    initial_state = struct(lit(-len(END)).alias("end"), empty_spans.alias("spans"))
    return aggregate(
        flatten(transform(messages, build_segments)), initial_state, accumulate_spans
    )["spans"]


def _with_part(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split oversized conversations into parts, using a distributed sort of only their rows.

    Turns that belong to a part have ``side`` 0. Each part also includes the preceding (-1) and
    following (1) turn as boundary context.
    """
    counts_df = turns_df.groupBy(col("conv_id").alias("long_id")).count()
    oversized_df = materialize(counts_df.filter(col("count") > turns_per_part))
    unsplit_df = turns_df.selectExpr("*", "0L AS part", "true AS is_whole", "0 AS side")
    if oversized_df.isEmpty():
        return unsplit_df
    join_condition = expr("conv_id <=> long_id")
    to_split_df = turns_df.join(oversized_df, join_condition, "left_semi")
    # A materialized row ID breaks ties so the sort can spread duplicate rows across partitions.
    indexed_df = materialize(
        to_split_df.withColumn("row", monotonically_increasing_id())
    )
    sort_keys = ["conv_id", asc_nulls_last("turn"), "role", "text", "row"]
    positioned_df = with_position(indexed_df, sort_keys, "place")
    bounds_df = positioned_df.groupBy(col("conv_id").alias("long_id")).agg(
        F.min("place").alias("first_place"), F.max("place").alias("last_place")
    )
    ranked_df = positioned_df.join(materialize(bounds_df), join_condition)
    source_part_sql = f"(place - first_place) DIV {turns_per_part}"
    target_part_sql = f"(place - side - first_place) DIV {turns_per_part}"
    split_df = (
        ranked_df.selectExpr("*", "explode(array(-1, 0, 1)) AS side")
        .filter("place - side BETWEEN first_place AND last_place")
        .filter(f"side = 0 OR {target_part_sql} != {source_part_sql}")
        .selectExpr(*turns_df.columns, target_part_sql, "false", "side")
    )
    return unsplit_df.join(oversized_df, join_condition, "left_anti").union(split_df)


def format_conversations(
    turns_df: DataFrame,
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Aggregate ``conv_id``, ``turn``, ``role`` and ``text`` rows into transcripts in one shuffle.

    Returns ``conv_id``, ``part``, ``is_whole``, ``formatted`` and ``loss_spans``: the ``start``
    (zero-based, in code points) and ``length`` of each ``loss_role`` text. Conversations longer
    than ``turns_per_part`` rows are split into parts of at most that size, so they are never
    collected in a single task. Concatenating the parts in ``part`` order (zero-based) reproduces
    the full transcript exactly. Span offsets are relative to their part. A part may start
    mid-message, so ``role_before`` holds the role of the preceding turn, or null.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form a single
    conversation. Turns are sorted by ``turn`` (nulls last), with ties broken by role and then
    escaped text. Duplicate rows are kept, other columns are ignored, and empty input produces empty
    output.
    """
    role = text_or_empty("role").alias("role")
    text = escape(text_or_empty("text")).alias("text")
    parts_df = _with_part(
        turns_df.select("conv_id", "turn", role, text), turns_per_part
    )
    side = col("side")
    turn_struct = when(side == 0, struct(isnull("turn"), "turn", "role", "text"))
    group_keys = ["conv_id", "part", "is_whole"]
    merged_df = parts_df.groupBy(*group_keys).agg(
        _merge_consecutive_turns(sort_array(collect_list(turn_struct))).alias(
            "messages"
        ),
        F.max(when(side < 0, col("role"))).alias("role_before"),
        F.max(when(side > 0, col("role"))).alias("role_after"),
    )
    messages = col("messages")
    return merged_df.withColumn(
        "messages", _with_message_prefixes(messages, col("role_before"))
    ).select(
        *group_keys,
        _render(messages, col("role_after")).alias("formatted"),
        _loss_spans(messages, loss_role).alias("loss_spans"),
        "role_before",
    )


def parse_turns(formatted: Column, role_before: Column | None = None) -> Column:
    """Parse a transcript back into the original ``role`` and ``text`` of each turn.

    When parsing a single part, pass its ``role_before``. Otherwise a message continued from the
    previous part gets a null role.
    """

    def split_turns(role: Column, body: Column) -> Column:
        return transform(
            _split_at(body, SEPARATOR),
            lambda text: struct(role.alias("role"), unescape(text).alias("text")),
        )

    def parse_with_header(header_and_body: Column) -> Column:
        header = substr(header_and_body[0], lit(len(START) + 1))
        role = unescape(replace(header, lit(_ROLE_NEWLINE_TOKEN), lit("\n")))
        return split_turns(role, header_and_body[1])

    def parse_message(message: Column) -> Column:
        body = substr(message, lit(len(SEPARATOR) + 1))
        continuation_turns = split_turns(lit(role_before).cast("string"), body)
        new_message_turns = let(_split_at(message, "\n", 2), parse_with_header)
        return when(message.startswith(SEPARATOR), continuation_turns).otherwise(
            new_message_turns
        )

    return flatten(
        transform(array_remove(_split_at(formatted, END), ""), parse_message)
    )


def loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by a transcript's loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )
