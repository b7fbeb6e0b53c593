"""Convert multi-party conversations into one training example per participant, using only DataFrame operations.

In each example, the participant's own turns take the assistant role and are trained on. Other participants
become named users, and system turns keep their role.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import broadcast_if_small, checkpointed, sanitize_text
from starloom.operators.columns import alias_columns
from starloom.operators.ordered import OrderedRows

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn headers and delimiters, ChatML by default. ``%s`` in the user header is replaced with the speaker's name."""

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name=%s\n"
    assistant: str = "<|im_start|>assistant\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]


def _collect_speakers() -> Column:
    return F.collect_set(F.nullif(F.col("role"), F.lit(SYSTEM)))


def _group_turns_by_conversation(turns_df: DataFrame) -> DataFrame:
    """Repartition by conversation, deduplicate the turns, assign them to part 0 and add the ``speakers`` list."""
    deduplicated_df = (
        turns_df.repartition("conv_id")
        .distinct()
        .withColumn("part", F.lit(0).cast("bigint"))
    )
    return deduplicated_df.withColumn(
        "speakers", _collect_speakers().over(Window.partitionBy("conv_id"))
    )


def _group_turns_by_part(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations into numbered parts and repartition by part, adding the whole conversation's ``speakers``.

    Only conversations that need more than one part are ranked, with the ranking distributed across tasks.
    """
    stats_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        *alias_columns(length=F.count("*"), speakers=_collect_speakers())
    )
    long_conversations = checkpointed(
        stats_df.filter(F.col("length") > turns_per_part).drop("length")
    )
    if not long_conversations.row_count:
        return _group_turns_by_conversation(turns_df)
    long_ids_df = broadcast_if_small(long_conversations, "long_id")
    join_condition = F.expr("conv_id <=> long_id")
    ranked_df = OrderedRows(
        turns_df.join(long_ids_df, join_condition, "left_semi").distinct(),
        ["conv_id"],
        _TURN_SORT_COLUMNS,
    ).scan()
    split_df = ranked_df.selectExpr(
        *turns_df.columns, f"(position - 1) DIV {turns_per_part} AS part"
    )
    parts_df = split_df.join(long_conversations.rows, join_condition).drop("long_id")
    return (
        _group_turns_by_conversation(
            turns_df.join(long_ids_df, join_condition, "left_anti")
        )
        .unionByName(parts_df)
        .repartition("conv_id", "part")
    )


def render_per_speaker(
    conversations_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render turns (conv_id, turn, role, text) once per ``speaker``, meaning each non-system role.

    Each row has the rendered ``text`` of the whole conversation and its loss ``mask``: the half-open spans, in code
    points, covering each of the speaker's messages and its end marker. Spans are computed from lengths, so
    markers inside a turn's text cannot shift them.

    For conversations too long for one row, set ``turns_per_part`` to render consecutive parts, numbered from 0 and
    distributed across tasks. Every part is rendered for every speaker, so their parts concatenate to the full text.

    Duplicate rows are dropped. Turns with the same number are ordered by role and text, and null turn numbers
    sort last. A null role becomes the speaker ``unknown``, null text is treated as empty, and turns with a null
    ``conv_id`` form one conversation. Whitespace in a name is replaced with ``_``. A system-only conversation
    produces one row with a null speaker and an empty mask.
    """
    if turns_per_part is not None and turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    turns_df = conversations_df.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_SPEAKER)).alias("role"),
        sanitize_text(),
    )
    group_keys = ["conv_id", "part", "speaker"]
    # All later steps group by at least conversation and part, so they reuse this partitioning without a shuffle.
    partitioned_df = (
        _group_turns_by_conversation(turns_df)
        if turns_per_part is None
        else _group_turns_by_part(turns_df, turns_per_part)
    )
    per_speaker_df = partitioned_df.withColumn("speaker", F.explode_outer("speakers"))

    is_speaker_turn = F.col("role") == F.col("speaker")
    header = (
        F.when(F.col("role") == SYSTEM, template.system)
        .when(is_speaker_turn, template.assistant)
        .otherwise(F.format_string(template.user, F.regexp_replace("role", r"\s", "_")))
    )
    rendered_df = per_speaker_df.withColumn(
        "piece", F.concat(header, "text", F.lit(template.end + template.separator))
    )
    cumulative_window = (
        Window.partitionBy(*group_keys)
        .orderBy(*_TURN_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets_df = rendered_df.withColumn(
        "end",
        F.sum(F.length("piece")).over(cumulative_window) - len(template.separator),
    )
    span_length = F.length("text") + len(template.end)
    span = F.struct((F.col("end") - span_length).alias("start"), "end")
    return with_offsets_df.groupBy(*group_keys).agg(
        F.count("*").alias("n_turns"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "piece")))["piece"], ""
        ).alias("text"),
        F.sort_array(F.collect_list(F.when(is_speaker_turn, span))).alias("mask"),
        F.sum(F.when(is_speaker_turn, span_length).otherwise(0)).alias(
            "n_trained_chars"
        ),
    )
