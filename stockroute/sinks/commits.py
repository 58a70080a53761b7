"""Optimistic concurrency control for writers that coordinate only through shared storage.

An output's state is a small JSON file, and each commit creates the next file in a numbered sequence. Only one writer
can create a given file; the others detect the conflict, reload the state and retry. No locks are held, so a failed
writer never blocks the others.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import SparkSession

from stockroute.storage import Location


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. None of the failed write is visible, so it is safe to retry."""


class Commit(NamedTuple):
    """A commit's sequence number and state. Number 0 represents an output that has never been written."""

    number: int
    state: dict


class CommitLog:
    """The commit log of the output at ``path``. Commits are numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, f"{path}/_commits")
        self._known = Commit(0, {})

    def newest(self) -> Commit:
        """Return the latest commit, using exponential search from the cached one to avoid listing a long log."""
        cached = self._known
        number, step = cached.number, 1
        while self._file(number + step).exists():
            number, step = number + step, 2 * step
        while step := step // 2:
            if self._file(number + step).exists():
                number += step
        if number > cached.number:
            self._known = cached = self.at(number)
        return cached

    def at(self, number: int) -> Commit:
        return Commit(number, json.loads(self._file(number).read()))

    def try_after(self, base: Commit, state: dict) -> bool:
        """Try to commit ``state`` on top of ``base``. Return False if ``base`` is no longer the latest commit."""
        return self._file(base.number + 1).claim(json.dumps(state))

    def commit_after(self, base: Commit, state: dict) -> Commit:
        if not self.try_after(base, state):
            raise ConcurrentWriteError(
                f"Another writer has committed to {self._folder.path} meanwhile; run this one again"
            )
        return Commit(base.number + 1, state)

    def _file(self, number: int) -> Location:
        return self._folder / f"{number:010d}.json"
