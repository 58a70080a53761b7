"""Select a referentially consistent snapshot of a database that is receiving writes.

The tasks of an extract do not share a transaction. However, ids increase monotonically and a parent row is inserted
before its children. Recording each table's high-water mark (its maximum id) after those of all tables that reference it
therefore guarantees that the rows up to these marks include their parents.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql.types import StructType

from stockroute.sources.database import (
    ALL_ROWS,
    Database,
    ids_above_predicate,
    ids_up_to_predicate,
)

ForeignKeys = Mapping[str, Mapping[str, str]]


@dataclass(frozen=True)
class SourceSnapshot:
    """The per-table high-water marks that define a consistent snapshot.

    ``links`` maps each table's foreign key columns to their parent tables. ``tables`` lists children before parents.
    ``ceilings`` holds the maximum id of every table with an ``id`` column, or None if the table was empty.
    """

    links: ForeignKeys
    tables: list[str]
    ceilings: dict[str, int | None]

    @classmethod
    def take(
        cls,
        database: Database,
        schemas: Mapping[str, StructType],
        foreign_keys: ForeignKeys,
    ) -> SourceSnapshot:
        parents = {
            table: sorted(set(foreign_keys.get(table, {}).values()) - {table})
            for table in schemas
        }
        tables = list(TopologicalSorter(parents).static_order())[::-1]
        max_ids = {
            table: database.ceiling(table)
            for table in tables
            if "id" in schemas[table].names
        }
        return cls(foreign_keys, tables, max_ids)

    def condition(self, table: str) -> str:
        """Return the SQL predicate that selects a table's rows in the snapshot.

        In a table without an ``id`` column, a row is included unless it references a row inserted after the snapshot.
        A dangling foreign key is a data quality issue in the source, and is copied unchanged.
        """
        if table in self.ceilings:
            return ids_up_to_predicate(self.ceilings[table])
        predicates = [
            f'("{column}" IS NULL OR "{column}" NOT IN (SELECT "id" FROM {parent} WHERE {self.beyond(parent)}))'
            for column, parent in self.links.get(table, {}).items()
        ]
        return " AND ".join(predicates) or ALL_ROWS

    def beyond(self, table: str) -> str:
        """Return the SQL predicate that selects rows inserted after the snapshot."""
        return ids_above_predicate(self.ceilings[table])

    def pointers_to(self, table: str) -> list[tuple[str, str]]:
        """Return the (child table, column) pair of every foreign key that references ``table``."""
        foreign_keys = self.links.items()
        return [
            (child, column)
            for child, columns in foreign_keys
            for column, parent in columns.items()
            if parent == table
        ]
