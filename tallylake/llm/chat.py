"""Convert a multi-party dialogue into one training example per participant.

In a participant's example, their turns have the assistant role, everyone else is a named user, and
only their own messages contribute to the loss. Examples are rendered in ChatML format::

    <|im_start|>user name=bob
    Lunch?<|im_end|>
    <|im_start|>assistant
    Gladly.<|im_end|>

Turns are shuffled before being replicated per participant. This takes a single shuffle, unless the
conversation is too large for one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tallylake.llm.columns import prefix_sums, sanitize_text
from tallylake.operators.joins import salted_lookup
from tallylake.operators.running import with_running_totals
from tallylake.sources.scratch import materialize

START, END = "<|im_start|>", "<|im_end|>"
UNKNOWN_NAME = "unknown"
_TURN_SORT_KEYS = ("unnumbered", "turn", "speaker", "text")


def build_participant_examples(
    turns: DataFrame,
    *,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    system_speaker: str = "system",
    part_turns: int = 1024,
    part_chars: int = 4 << 20,
) -> DataFrame:
    """Build one training example per conversation, part and participant.

    Columns: ``conv_id``; ``part``, ascending from 0; ``speaker``, who has the assistant role;
    ``messages`` (role, name, content, train); the rendered ``text``; ``loss_spans``, the half-open
    code point ranges of that speaker's contents, including end markers; and ``loss_chars``.

    A conversation too large for one row is split into parts of at most `part_turns` turns and
    `part_chars` characters plus one turn; turns are never split or dropped. Every part is rendered
    for every participant of the conversation, with no loss spans if they do not speak in it, so
    each participant's parts cover the whole dialogue.

    The system speaker keeps the system role, and a null speaker appears as the user ``unknown``.
    Neither gets an example, so a conversation with only these two produces no rows. Null text is
    treated as empty, null turn numbers sort last, and null conversation ids form one conversation.
    Ties on turn number are broken by speaker and text, and duplicate rows are kept as separate
    turns. ChatML markers in the text are escaped by inserting a space. Other columns are ignored.
    """
    normalized = turns.select(
        col(conversation_column).alias("conv_id"),
        col(turn_column).isNull().alias("unnumbered"),
        col(turn_column).alias("turn"),
        col(speaker_column).cast("string").alias("speaker"),
        sanitize_text(text_column).alias("text"),
    )
    examples = _split_by_participant(
        normalized, system_speaker, part_turns, part_chars
    ).withColumn(
        "messages",
        transform("turns", lambda t: _build_message(t, col("speaker"), system_speaker)),
    )
    rendered = examples.withColumn(
        "pieces", transform("messages", _render_message)
    ).withColumn("loss_spans", _loss_spans(col("messages"), col("pieces")))
    loss_chars = aggregate(
        "loss_spans", lit(0), lambda acc, s: acc + s["end"] - s["start"]
    )
    return rendered.select(
        "conv_id",
        "part",
        "speaker",
        "messages",
        array_join("pieces", "").alias("text"),
        "loss_spans",
        loss_chars.alias("loss_chars"),
    )


def _split_by_participant(
    turns: DataFrame, system_speaker: str, part_turns: int, part_chars: int
) -> DataFrame:
    """Return each ``part`` with its ``turns``, once per ``speaker`` in the whole conversation.

    Only oversized conversations need the distributed ranking and the join to their participants.
    """
    turn_weight = greatest(length("text").cast("long") * part_turns, lit(part_chars))
    capacity = part_turns * part_chars
    sizes = turns.groupBy("conv_id").agg(F.sum(turn_weight).alias("size"))
    oversized = materialize(sizes.filter(col("size") > capacity))
    if oversized.isEmpty():
        return _explode_participants(turns, system_speaker)
    with_size = salted_lookup(
        turns, oversized, ["conv_id"], "left", spread_by=["turn", "text"]
    )
    ranked = with_running_totals(
        with_size.filter("size IS NOT NULL"),
        ["conv_id"],
        _TURN_SORT_KEYS,
        {"used": turn_weight},
    )
    parts = _collect_turns(
        ranked, call_function("div", col("used") - turn_weight, lit(capacity))
    )
    participant_turns = ranked.filter(col("speaker") != system_speaker)
    participants = materialize(
        participant_turns.select("conv_id", "speaker").distinct()
    )
    single_part = _explode_participants(
        with_size.filter("size IS NULL"), system_speaker
    )
    return single_part.unionByName(
        salted_lookup(parts, participants, ["conv_id"], spread_by=["part"])
    )


def _explode_participants(turns: DataFrame, system_speaker: str) -> DataFrame:
    """Explode single-part conversations by speaker. No join is needed, as one row has them all."""
    speakers = array_distinct(
        F.filter("turns.speaker", lambda name: name != system_speaker)
    )
    return _collect_turns(turns, lit(0).cast("long")).withColumn(
        "speaker", explode(speakers)
    )


def _collect_turns(turns: DataFrame, part: Column) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct(*_TURN_SORT_KEYS)))
    return (
        turns.withColumn("part", part)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )


def _build_message(turn: Column, assistant: Column, system_speaker: str) -> Column:
    is_assistant = turn["speaker"].eqNullSafe(assistant)
    is_system = turn["speaker"].eqNullSafe(system_speaker)
    name = regexp_replace(coalesce(turn["speaker"], lit(UNKNOWN_NAME)), r"[\s<>|]", "_")
    return struct(
        when(is_assistant, "assistant")
        .when(is_system, "system")
        .otherwise("user")
        .alias("role"),
        when(~is_assistant & ~is_system, name).alias("name"),
        regexp_replace(turn["text"], r"<(?=\|im_(?:start|end)\|>)", "< ").alias(
            "content"
        ),
        is_assistant.alias("train"),
    )


def _render_message(message: Column) -> Column:
    header = concat_ws(" name=", message["role"], message["name"])
    return concat(lit(START), header, lit("\n"), message["content"], lit(f"{END}\n"))


def _loss_spans(messages: Column, rendered_messages: Column) -> Column:
    def build_span(message: Column, end_offset: Column) -> Column:
        end = end_offset - len("\n")
        start = end - len(END) - length(message["content"])
        return when(message["train"], struct(start.alias("start"), end.alias("end")))

    end_offsets = prefix_sums(transform(rendered_messages, lambda text: length(text)))
    return array_compact(zip_with(messages, end_offsets, build_span))
