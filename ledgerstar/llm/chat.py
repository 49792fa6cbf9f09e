"""Build training examples from multi-speaker conversations, one from each participant's perspective."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    length,
    lit,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    transform,
    trim,
    url_encode,
    when,
)

from ledgerstar.llm.batches import sanitize_text
from ledgerstar.operators.lookup import lookup, materialize_lookup
from ledgerstar.operators.ordered import with_row_number
from ledgerstar.runtime.scratch import materialize

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
UNKNOWN = "unknown"
# ChatML special tokens.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
_TURN_SORT_COLUMNS = ("turn", "speaker", "text")


def _collect_turns(turns: DataFrame) -> DataFrame:
    return turns.groupBy("conv_id", "part").agg(
        sort_array(collect_list(struct(*_TURN_SORT_COLUMNS))).alias("turns")
    )


def _expand_parts_by_speaker(turns: DataFrame, max_turns: int) -> DataFrame:
    """Split conversations into parts of up to ``max_turns`` and emit each part once per speaker in the conversation."""
    part_speakers = array_remove(array_distinct("turns.speaker"), SYSTEM)
    long_conv_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .filter(col("count") > max_turns)
        .select("conv_id"),
        "long",
    )
    if long_conv_ids.isEmpty():
        unsplit = _collect_turns(turns.withColumn("part", lit(0).cast("bigint")))
        return unsplit.withColumn("speaker", explode_outer(part_speakers))

    def join_on_conv_id(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        return lookup(df, lookup_df, "conv_id", how, null_safe=True)

    numbered = with_row_number(
        join_on_conv_id(turns, long_conv_ids, "semi"),
        "serial",
        ["conv_id", *_TURN_SORT_COLUMNS],
    )
    first_turns = materialize_lookup(
        numbered.groupBy("conv_id").agg(F.min("serial").alias("first")), "first-turns"
    )
    split_turns = join_on_conv_id(numbered, first_turns, "inner").select(
        *turns.columns, expr(f"(serial - first) div {max_turns} AS part")
    )
    parts = _collect_turns(
        split_turns.unionByName(
            join_on_conv_id(turns, long_conv_ids, "anti").withColumn("part", lit(0))
        )
    )
    participants = (
        join_on_conv_id(turns, long_conv_ids, "semi")
        .filter(col("speaker") != SYSTEM)
        .selectExpr("conv_id", "speaker AS seat")
    )
    participant_parts = join_on_conv_id(
        parts, materialize_lookup(participants.distinct(), "seats"), "left"
    )
    speakers = when(col("seat").isNull(), part_speakers).otherwise(array("seat"))
    return participant_parts.withColumn("speaker", explode_outer(speakers))


def _escape_special_tokens(text: Column) -> Column:
    r"""Prevent special-token injection with a reversible escape: ``<|`` becomes ``<\|``, and ``<\|`` becomes ``<\\|``."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _build_message(turn: Column, assistant_speaker: Column) -> Column:
    is_user = (turn.speaker != SYSTEM) & (turn.speaker != assistant_speaker)
    role = when(turn.speaker == SYSTEM, SYSTEM).when(is_user, USER).otherwise(ASSISTANT)
    return struct(
        role.alias("role"),
        when(is_user, turn.speaker).alias("name"),
        turn.text.alias("content"),
    )


def _render_message(message: Column) -> Column:
    name = coalesce(concat(lit(" name="), url_encode(message["name"])), lit(""))
    return struct(
        concat(lit(OPEN), message.role, name, lit("\n")).alias("head"),
        concat(_escape_special_tokens(message.content), lit(CLOSE)).alias("body"),
        (message.role == ASSISTANT).alias("is_trained"),
    )


def _build_loss_mask(blocks: Column) -> Column:
    def accumulate_spans(acc: Column, block: Column) -> Column:
        start = acc.position + length(block["head"])
        end = start + length(block.body)
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(block.is_trained, array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return struct((end + 1).alias("position"), spans.alias("spans"))

    initial = expr(
        "named_struct('position', 0L, 'spans', cast(array() AS array<struct<start:bigint,end:bigint>>))"
    )
    return aggregate(blocks, initial, accumulate_spans, lambda acc: acc.spans)


def rotate_perspectives(
    conversations: DataFrame, speaker: str = "role", max_turns: int = 512
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the others as named users.

    ``messages`` lists the turns as (role, name, content) and ``text`` renders them in ChatML, with names
    URL-encoded. ``mask`` lists the spans of ``text`` to train on as half-open code point ranges, covering the
    participant's own turns and their end tokens. System turns keep their role and the system is not a participant.
    A conversation with only system turns produces a row with a null ``speaker`` and an empty mask.

    Turns are ordered by ``turn``, nulls first, then by speaker and text; duplicate rows are kept. A null or blank
    speaker becomes "unknown", a null text becomes empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored.

    Conversations are split into rows of at most ``max_turns`` turns, numbered from 0 in ``part``. Parts are not
    standalone examples: every participant gets all of them, and concatenating their texts in order gives the full
    example. Each ``mask`` is relative to the start of its part, and is empty if the participant has no turns there.
    """
    speaker_name = coalesce(nullif(trim(sanitize_text(speaker)), lit("")), lit(UNKNOWN))
    turns = conversations.select(
        "conv_id", "turn", speaker_name.alias("speaker"), sanitize_text().alias("text")
    )
    perspectives = _expand_parts_by_speaker(turns, max_turns)
    perspectives = perspectives.withColumn(
        "messages",
        transform("turns", lambda turn: _build_message(turn, col("speaker"))),
    )
    rendered = transform(
        "blocks", lambda block: concat(block["head"], block.body, lit("\n"))
    )
    return perspectives.withColumn(
        "blocks", transform("messages", _render_message)
    ).select(
        "conv_id",
        "part",
        "speaker",
        "messages",
        array_join(rendered, "").alias("text"),
        _build_loss_mask(col("blocks")).alias("mask"),
    )
