"""Heuristic quality rules: a table of thresholds, compiled into a projection of built-in functions.

Everything is worked out within a document's own row, so there is no shuffle and no user function.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import select_id_and_text
from starloom.llm.words import WORD_PATTERN
from starloom.operators.columns import alias_columns

REPEAT_WINDOW = 8

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """the of and to a in is that it for was on with as be by at this have from or an are not but
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les un une du en que est dans qui pour pas au sur avec ce il
    el y los del se las por con no su al lo una para es como""".split()
)


class Rule(NamedTuple):
    """A document fails if its ``count``, divided by the count ``per`` if one is named, is outside the bounds.

    A rule whose divisor is 0 does not apply.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    Rule("too_short", "n_words", least=20),
    Rule("repeated_passages", "n_repeat_words", "n_words", most=0.3),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", least=2, most=12),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("capitals", "n_capitals", "word_chars", most=0.3),
    Rule("few_letters", "n_letterless_words", "n_words", most=0.3),
    Rule("few_stop_words", "n_stop_words", "n_words", least=0.02),
    Rule("stutter", "n_doubled_words", "n_words", most=0.2),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.4),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Pasted into a lambda, it would be evaluated again for each element."""
    return F.transform(F.array(value), body)[0]


def _count_matching(values: Column, test: Callable[..., Column]) -> Column:
    return F.size(F.filter(values, test))


def _count_covered_words(starts: Column) -> Column:
    """How many words the windows at these ascending starts cover."""
    added = F.transform(
        starts, lambda at, i: F.least(F.lit(REPEAT_WINDOW), at - F.get(starts, i - 1))
    )
    return F.aggregate(added, F.lit(0), lambda total, words: total + words)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """How many words the repeated ones among a text's windows cover. Sorting makes these neighbours."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            return (window.words == F.get(ordered, i - 1).words) | (
                window.words == F.get(ordered, i + 1).words
            )

        return F.sort_array(F.filter(ordered, has_twin).start)

    ordered = F.sort_array(
        F.transform(
            windows, lambda words, i: F.struct(*alias_columns(words=words, start=i))
        )
    )
    all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_differ, 0).otherwise(
        _evaluate_once(_evaluate_once(ordered, repeated_starts), _count_covered_words)
    )


def _count_repeated_words(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    windows = F.transform(
        starts,
        lambda at: F.concat_ws(
            " ", *(words[at + step] for step in range(REPEAT_WINDOW))
        ),
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW,
        _evaluate_once(windows, _count_words_in_repeated_windows),
    ).otherwise(0)


def compute_text_counts(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """A struct of all the counts that rules can use, for a text that is not null.

    Lines are split at line feeds and count only if they have a word. ``n_dup_lines`` are equal to an earlier
    line, ``n_doubled_words`` to the word before, and ``n_repeat_words`` lie in a run of eight words that the text
    has more than once.
    """

    def counts(words: Column, lines: Column) -> Column:
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_letterless_words": _count_matching(
                words, lambda word: ~word.rlike(r"\p{L}")
            ),
            "n_stop_words": _count_matching(
                words,
                lambda word: word.isin(
                    sorted({*stop_words, *map(str.title, stop_words)})
                ),
            ),
            "n_doubled_words": _count_matching(
                words, lambda word, i: word == F.get(words, i - 1)
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(r"^[ \t]*[-*•] ")
            ),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: line.endswith("...") | line.endswith("…")
            ),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in found.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(all_lines, lambda lines: counts(words, lines)),
    )


def _violates_rule(rule: Rule) -> Column:
    value = F.try_divide(rule.count, rule.per) if rule.per else F.col(rule.count)
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """For every row, its ``doc_id``, its ``text_counts``, its ``failed_rules`` in order, and whether it is ``kept``.

    A value right on a bound passes. A text that is null or blank has counts of 0, and so fails as too short.
    Rows are independent, whatever their ids.
    """
    counts = F.inline(F.array(compute_text_counts(F.col("text"), stop_words)))
    failed = F.array_compact(
        F.array(*(F.when(_violates_rule(rule), rule.name) for rule in rules)).cast(
            "array<string>"
        )
    )
    judged = (
        select_id_and_text(docs)
        .select("doc_id", counts)
        .withColumn("failed_rules", failed)
    )
    return judged.withColumn("kept", F.size("failed_rules") == 0)
