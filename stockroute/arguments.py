"""Helpers for normalising options that may come from the command line."""

from __future__ import annotations

from collections.abc import Sequence

Names = str | Sequence[str]


def to_name_list(names: Names) -> list[str]:
    """Normalise one or more names to a deduplicated list, preserving order."""
    unique_names = list(dict.fromkeys([names] if isinstance(names, str) else names))
    if not unique_names:
        raise ValueError("Expected at least one name")
    return unique_names
