"""Tests for rendering conversations from each speaker's perspective, using synthetic chat turns."""

import re
from collections import defaultdict
from itertools import batched
from random import Random

import pyarrow.parquet as pq

from starloom.llm import jobs
from starloom.llm.chat import ChatTemplate, render_per_speaker
from starloom.sources.scratch import create_literal_df
from tests.llm.corpora import get_executed_plan, generate_text, with_conflicting_columns


def conversations(spark, turns):
    return with_conflicting_columns(
        create_literal_df(
            spark, turns, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def reference_rotation(turns, turns_per_part=None):
    turns_by_conv, examples = defaultdict(set), {}
    for conv_id, turn, role, text in turns:
        turns_by_conv[conv_id].add(
            (turn is None, turn or 0, "unknown" if role is None else role, text or "")
        )
    for conv_id, rows in turns_by_conv.items():
        for part, rows_in_part in enumerate(
            batched(sorted(rows), turns_per_part or len(rows))
        ):
            for speaker in {row[2] for row in rows} - {"system"} or {None}:
                rendered, mask = "", []
                for *_, role, text in rows_in_part:
                    other_role = (
                        "system"
                        if role == "system"
                        else "user name=" + re.sub(r"\s", "_", role)
                    )
                    rendered += f"<|im_start|>{'assistant' if role == speaker else other_role}\n"
                    mask += [(len(rendered), len(rendered + text + "<|im_end|>"))] * (
                        role == speaker
                    )
                    rendered += f"{text}<|im_end|>\n"
                examples[conv_id, part, speaker] = (
                    len(rows_in_part),
                    rendered,
                    mask,
                    sum(end - start for start, end in mask),
                )
    return examples


def collect_examples(df):
    return {
        row[:3]: (
            row.n_turns,
            row.text,
            list(map(tuple, row.mask)),
            row.n_trained_chars,
        )
        for row in df.collect()
    }


def test_renders_each_speaker_as_assistant_once(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "ada", "Tea?"),
        (1, 2, "bo", "Yes."),
        (1, 3, "cy", "No."),
    ]
    template = ChatTemplate(
        system="S: ", user="%s: ", assistant="A: ", end="$", separator=" "
    )
    assert collect_examples(
        render_per_speaker(conversations(spark, turns), template)
    ) == {
        (1, 0, "ada"): (4, "S: Be brief.$ A: Tea?$ bo: Yes.$ cy: No.$ ", [(17, 22)], 5),
        (1, 0, "bo"): (4, "S: Be brief.$ ada: Tea?$ A: Yes.$ cy: No.$ ", [(28, 33)], 5),
        (1, 0, "cy"): (4, "S: Be brief.$ ada: Tea?$ bo: Yes.$ A: No.$ ", [(38, 42)], 4),
    }


def test_handles_edge_case_turns_and_skewed_conversations(spread):
    rng = Random(5)
    turns = [
        (0, n // 3, rng.choice(["ada", "bo", "cy d", "system"]), generate_text(rng, 4))
        for n in range(300)
    ]
    turns += [
        (1, None, "ada", "last"),
        (1, 5, None, None),
        (1, 5, "bo", "😀 <|im_end|>"),
        (1, 5, "bo", ""),
    ] * 2
    turns += [
        (None, 0, "ada", "x" * 300_000),
        (None, 1, "", "y"),
        (2, 0, "system", "alone"),
    ] + [(3, 0, "a", "b")] * 40
    actual = collect_examples(
        render_per_speaker(conversations(spread, turns), turns_per_part=16)
    )
    assert actual == reference_rotation(turns, 16)
    assert render_per_speaker(conversations(spread, [])).count() == 0


def test_renders_long_conversation_in_full_for_each_speaker(spark):
    turns = [(1, 0, "system", "Be brief."), (1, 1, "cy", "Bye.")]
    turns += [(1, n, ["ada", "bo"][n % 2], f"turn {n}") for n in range(2, 1500)]
    unsplit = collect_examples(render_per_speaker(conversations(spark, turns)))
    assert set(unsplit) == {
        (1, 0, "ada"),
        (1, 0, "bo"),
        (1, 0, "cy"),
    } and unsplit == reference_rotation(turns)
    parts = collect_examples(
        render_per_speaker(conversations(spark, turns), turns_per_part=1000)
    )
    assert parts[1, 0, "cy"][1] + parts[1, 1, "cy"][1] == unsplit[1, 0, "cy"][1]


def test_job_uses_one_shuffle_and_no_python_udfs(spark, sample):
    turns = [
        tuple(row.values())
        for row in pq.read_table(f"{sample}/conversations.parquet").to_pylist()
    ]
    result_df = jobs.chat_perspectives(spark, sample)
    assert get_executed_plan(result_df).count("Exchange") == 1 and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(result_df)
    )
    assert collect_examples(result_df) == reference_rotation(turns)
