"""Regex-based detectors for structured PII: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    exists,
    forall,
    lit,
    regexp_count,
    reverse,
    split,
    transform,
    when,
)

from stockroute.llm.expressions import find_matches, total
from stockroute.llm.spans import find_spans


class PiiDetector(NamedTuple):
    """Detect one ``kind`` of PII as the matches of ``pattern`` that pass the ``check`` validator.

    A match that fails validation is discarded entirely. ``clue`` is a cheaper prefilter regex: texts that do not match
    it are skipped.
    """

    kind: str
    pattern: str
    clue: str = ""
    check: Callable[[Column], Column] | None = None

    def occurs(self, text: Column) -> Column:
        return text.rlike(self.clue) & exists(
            find_matches(text, self.pattern), self._passes
        )

    def spans(self, text: Column) -> Column:
        def label_span(span: Column) -> Column:
            return span.withField("kind", lit(self.kind)).withField(
                "replacement", lit(f"[{self.kind.upper()}]")
            )

        valid_spans = F.filter(
            find_spans(text, self.pattern), lambda span: self._passes(span["value"])
        )
        return when(
            text.rlike(self.clue), transform(valid_spans, label_span)
        ).otherwise(array())

    def _passes(self, value: Column) -> Column:
        return self.check(value) if self.check else lit(True)


def _digit_count(value: Column) -> Column:
    return regexp_count(value, lit("[0-9]"))


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(value: Column) -> Column:
    """Check that ``value`` has 13 to 19 digits and a valid Luhn checksum."""

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    checksum = total(
        transform(reverse(find_matches(value, "[0-9]")), apply_luhn_weight)
    )
    return _digit_count(value).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return _digit_count(value).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear and prevent stack
# overflows on very long runs of letters or digits.
PII_DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        _is_ip_address,
    ),
    PiiDetector("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card_number),
    PiiDetector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _is_phone_number),
)
