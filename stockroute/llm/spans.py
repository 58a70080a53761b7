"""Column expressions for finding and replacing spans of text.

A span has ``start`` and exclusive ``end`` offsets in code points, and the matched ``value``. It also carries byte
offsets, because slicing a string at a code point requires scanning it from the beginning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    zip_with,
)

from stockroute.llm.expressions import let, find_matches, prefix_scan


def find_spans(text: Column, pattern: str) -> Column:
    """Return the spans of the leftmost, non-overlapping matches of ``pattern``, which must not match the empty string."""

    def build_spans(parts: Column) -> Column:
        def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            lengths = transform(
                parts["values"],
                lambda value, i: length_fn(parts["gaps"][i]) + length_fn(value),
            )
            return prefix_scan(lengths, lambda acc, length: acc + length)

        def build_span(end: Column, i: Column) -> Column:
            value = parts["values"][i]
            return struct(
                (end[0] - F.length(value)).alias("start"),
                end[0].alias("end"),
                (end[1] - octet_length(value)).alias("byte_start"),
                end[1].alias("byte_end"),
                value.alias("value"),
            )

        ends = zip_with(
            end_offsets(F.length),
            end_offsets(octet_length),
            lambda char_end, byte_end: array(char_end, byte_end),
        )
        return transform(ends, build_span)

    return let(
        struct(
            find_matches(text, pattern).alias("values"),
            split(text, pattern).alias("gaps"),
        ),
        build_spans,
    )


def drop_nested_spans(spans: Column) -> Column:
    """Return the spans not contained in another, in text order. Of spans with identical offsets, the first is kept."""

    def sort_key(span: Column, i: Column) -> Column:
        return struct(
            span["start"].alias("start"), (-span["end"]).alias("back"), i.alias("place")
        )

    def sort_and_filter(all_spans: Column) -> Column:
        return let(
            transform(
                sort_array(transform(all_spans, sort_key)),
                lambda key: all_spans[key["place"]],
            ),
            keep_outermost,
        )

    def keep_outermost(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span["end"] > coalesce(get(max_ends, i - 1), lit(0)),
            ),
        )

    return let(spans, sort_and_filter)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Spans must come from ``drop_nested_spans`` and may partially overlap."""

    def splice(text_bytes: Column, sorted_spans: Column) -> Column:
        def gap_before(i: Column, end: Column) -> Column:
            start = coalesce(get(sorted_spans, i - 1)["byte_end"], lit(0))
            return substring(text_bytes, start + 1, greatest(end - start, lit(0))).cast(
                "string"
            )

        pieces = transform(
            sorted_spans,
            lambda span, i: concat(
                gap_before(i, span["byte_start"]), span["replacement"]
            ),
        )
        return concat(
            array_join(pieces, ""), gap_before(size(sorted_spans), F.length(text_bytes))
        )

    return let(
        text.cast("binary"),
        lambda text_bytes: let(
            spans, lambda sorted_spans: splice(text_bytes, sorted_spans)
        ),
    )
