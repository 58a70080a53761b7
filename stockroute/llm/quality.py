"""Evaluate document quality with threshold rules, compiled into a single projection of built-in functions.

No shuffle or UDF is needed. The signals follow Rae et al., "Scaling language models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stockroute.llm.expressions import WORD_PATTERN, indices, let, text_or_empty, words

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from have in is it not of on or that the this to was with
    als auch auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu
    au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une
    al como con de del el en es la las lo los no para por que se su un una y
    """.split())

SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*+[-*•‣◦]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*+$"

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


class QualityRule(NamedTuple):
    """Inclusive bounds for a signal, which is either a count from ``text_counts`` or one of the ``RATIOS``."""

    signal: str
    lowest: float = float("-inf")
    highest: float = float("inf")


PROSE_RULES = (
    QualityRule("n_words", lowest=50),
    QualityRule("mean_word_length", lowest=3, highest=10),
    QualityRule("symbols_per_word", highest=0.1),
    QualityRule("stop_word_share", lowest=0.03),
    QualityRule("repeated_word_share", highest=0.5),
    QualityRule("words_per_line", lowest=3),
    QualityRule("duplicate_line_share", highest=0.5),
    QualityRule("bullet_line_share", highest=0.9),
    QualityRule("ellipsis_line_share", highest=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add a ``quality`` struct with the ``text_counts``, the out-of-range signals as ``failed_rules``, and ``kept``.

    A ratio with a zero denominator is 0, so null or empty text fails every positive lower bound. Rows are evaluated
    independently and none are dropped. The default stop words cover four languages; override them for other languages.
    """
    return docs.withColumn(
        "quality", compile_rules(text_or_empty(text), rules, stop_words)
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``apply_rules`` would mark as ``kept``, with the schema unchanged."""
    return docs.where(
        compile_rules(text_or_empty(text), rules, stop_words)["kept"].eqNullSafe(True)
    )


def compile_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    """Build a struct of the counts, ``failed_rules`` and ``kept``. Each count is computed once and shared by all rules."""

    def evaluate_rules(counts: Column) -> Column:
        def get_signal(name: str) -> Column:
            if name not in RATIOS:
                return counts[name]
            return coalesce(
                try_divide(*[counts[count_name] for count_name in RATIOS[name]]),
                lit(0.0),
            )

        violations = [
            when(
                ~get_signal(rule.signal).between(rule.lowest, rule.highest), rule.signal
            )
            for rule in rules
        ]
        failed_rules = F.filter(
            array(*violations).cast("array<string>"), lambda name: name.isNotNull()
        )
        return let(
            failed_rules,
            lambda names: counts.withField("failed_rules", names).withField(
                "kept", size(names) == 0
            ),
        )

    return let(text_counts(text, stop_words), evaluate_rules)


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of word, symbol and line counts for the whole text. Lines without words are ignored."""
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_stop_words": size(
                F.filter(tokens, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_counts(tokens, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return (line.contains("...") | line.contains("…")) & line.rlike(
        ELLIPSIS_LINE_PATTERN
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting makes equal trigrams adjacent. Sorting strings is slow, so only candidates with matching hashes are sorted.
    """

    def build_trigram(position: Column) -> Column:
        return struct(
            concat_ws(" ", *_trigram_at(tokens, position)).alias("words"),
            position.alias("place"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            indices(size(trigrams) - 1),
            lambda i: trigrams[i]["words"] == trigrams[i + 1]["words"],
        )
        positions = transform(
            duplicate_indices,
            lambda i: array(
                *[
                    trigrams[i + j]["place"] + offset
                    for j in (0, 1)
                    for offset in (0, 1, 2)
                ]
            ),
        )
        return size(array_distinct(flatten(positions)))

    return let(
        sort_array(transform(_find_candidate_trigrams(tokens), build_trigram)),
        count_covered_words,
    )


def _find_candidate_trigrams(tokens: Column) -> Column:
    """Return the positions of trigrams that share a hash.

    They are found by sorting longs that pack the hash into the high 32 bits and the position into the low bits.
    """

    def pack_hash_and_position(position: Column) -> Column:
        return shiftleft(xxhash64(*_trigram_at(tokens, position)), 32).bitwiseOR(
            position
        )

    def find_colliding_positions(entries: Column) -> Column:
        def hash_matches_next(i: Column) -> Column:
            return shiftright(entries[i].bitwiseXOR(entries[i + 1]), 32) == 0

        match_indices = F.filter(indices(size(entries) - 1), hash_matches_next)
        collisions = array_distinct(
            flatten(
                transform(match_indices, lambda i: array(entries[i], entries[i + 1]))
            )
        )
        return transform(
            collisions, lambda entry: entry.bitwiseAND(2**31 - 1).cast("int")
        )

    return let(
        sort_array(transform(indices(size(tokens) - 2), pack_hash_and_position)),
        find_colliding_positions,
    )


def _trigram_at(tokens: Column, position: Column) -> list[Column]:
    return [tokens[position], tokens[position + 1], tokens[position + 2]]
