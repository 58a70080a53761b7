"""Parse and normalise the ERP's free-text fields. Unparseable values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    right,
    rpad,
    translate,
    trim,
    when,
)

PHONE_DIGITS = 10


def referenced_id(text: Column | str) -> Column:
    """The id in a pointer such as ``sale.order,17``: its second comma-separated field."""
    return regexp_extract(text, r"^[^,]*, *([+-]?[0-9]+) *(?:,|\z)", 1).try_cast("long")


def parse_price(text: Column | str) -> Column:
    """Parse a manually entered price, such as ``1,250.00``, into a decimal."""
    cleaned = translate(text, " ,", "")
    return when(
        cleaned.rlike(r"^[0-9]{1,12}(\.[0-9]{1,2})?\z"),
        cleaned.try_cast("decimal(16,2)"),
    )


def phone_key(phone: Column | str) -> Column:
    """Return the last ten digits as a format-independent key, or null for short numbers and all-zero placeholders."""
    digits = right(regexp_replace(phone, "[^0-9]", ""), lit(PHONE_DIGITS))
    return when(
        (length(digits) == PHONE_DIGITS) & (digits != "0" * PHONE_DIGITS), digits
    )


def ascii_lower(text: Column | str) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def name_key(name: Column | str) -> Column:
    """Normalise a name's ASCII case and spacing for matching. Returns null if the result is empty."""
    return nullif(trim(regexp_replace(ascii_lower(name), " +", " ")), lit(""))


def timestamp_text(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, adding six fractional digits only for non-zero microseconds."""
    text = timestamp.cast("string")
    return when(
        text.contains("."), rpad(text, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")
    ).otherwise(text)


def spreadsheet_time(timestamp: Column) -> Column:
    """Format a timestamp with a leading apostrophe so that spreadsheets do not reformat it."""
    return concat(lit("'"), timestamp_text(timestamp))
