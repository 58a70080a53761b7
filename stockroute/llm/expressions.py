"""Column expressions for per-row text processing that run in near-linear time in the text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)

# In Spark regexes, whitespace covers only the space and the ASCII control characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def find_matches(text: Column, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of ``pattern``."""
    return regexp_extract_all(text, lit(pattern), 0)


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return find_matches(text, WORD_PATTERN)


def word_count(text: Column) -> Column:
    return size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a higher-order function, it would be evaluated per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum. ``combine`` must be associative.

    Each pass doubles the stride. Appending to an accumulator instead would copy it once per element.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, index: when(
                index >= stride, combine(acc[index - stride], value)
            ).otherwise(value),
        )

    def run_passes(bound_values: Column) -> Column:
        num_passes = ceil(log2(size(bound_values)))
        return aggregate(
            transform(indices(num_passes), lambda power: F.pow(2, power).cast("int")),
            bound_values,
            scan_step,
        )

    return let(values, run_passes)


def bisect_left(sorted_values: Column, target: Column) -> Column:
    """Count the values below ``target`` by binary search. ``sorted_values`` must be ascending and should be bound by ``let``."""

    def search_step(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_values, count + stride - 1) < target, count + stride
        ).otherwise(count)

    return aggregate(
        lit([2**power for power in reversed(range(30))]), lit(0), search_step
    )


def uniform(seed: int, *values: Column | str) -> Column:
    """Hash ``values`` to a deterministic pseudo-random number in [0, 1), so task retries produce the same result."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / float(2**53)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact where double division would lose precision."""
    return call_function("div", dividend, lit(divisor))
