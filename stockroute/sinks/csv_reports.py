"""Write reports as sorted, labelled CSV files that open in a spreadsheet and round-trip losslessly.

A report is a directory with one subdirectory per section, named after the section title. Every file has a header row,
and reading a section's files in name order gives the sort order, so a large report never needs a single partition.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, lit, ltrim

from stockroute.functions.amounts import cast_decimals_to_double
from stockroute.functions.text import spreadsheet_time, timestamp_text
from stockroute.sinks.headings import format_heading
from stockroute.sinks.versions import Versions
from stockroute.sources.schemas import TEXT, record
from stockroute.storage import resolve_output_root

log = logging.getLogger(__name__)

# Quotes are escaped by doubling, and spaces and carriage returns are preserved.
# Null is written as an empty field and the empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def create_csv_text_reader(spark: SparkSession, columns: list[str]) -> DataFrameReader:
    """Create a reader that validates each file's header and reads every field as a string, exactly as written."""
    # Spark reads any field equal to nullValue as null. A random sentinel keeps "" distinct from an empty field.
    return spark.read.schema(record(**dict.fromkeys(columns, TEXT))).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=uuid.uuid4().hex
    )


@dataclass(frozen=True)
class Report:
    """The layout of a CSV report.

    ``order`` lists the sort columns: ascending with nulls last, or descending with nulls first if prefixed with ``-``.
    ``hidden`` columns can be sorted on but are not written. ``guard_times`` prefixes timestamps with an apostrophe.
    ``labels`` overrides the default column headings.
    """

    name: str
    title: str
    order: tuple[str, ...] = ()
    hidden: tuple[str, ...] = ()
    guard_times: bool = False
    labels: Mapping[str, str] = field(default_factory=dict)

    def publish(
        self, df: DataFrame, output_root: str | None, *run_key: object
    ) -> DataFrame:
        """Write ``df`` to ``<output_root>/<name>/<run_key>`` and return the data read back from the files.

        ``run_key`` is usually the report date. Publishing again with the same key replaces the report.
        """
        return self.publish_sections({self.title: df}, output_root, *run_key)[
            self.title
        ]

    def publish_sections(
        self,
        sections: Mapping[str, DataFrame],
        output_root: str | None,
        *run_key: object,
    ) -> dict[str, DataFrame]:
        """Atomically write several DataFrames, keyed by section title, as one report."""
        spark = next(iter(sections.values())).sparkSession
        path = "/".join(
            [resolve_output_root(spark, output_root), self.name, *map(str, run_key)]
        )
        with Versions(spark, path).write() as version:
            section_schemas = {
                title: self._write(df, f"{version.path}/{title}")
                for title, df in sections.items()
            }
            version.notes.update(title=self.title, sections=section_schemas)
        log.info("%s written to %s", self.title, version.path)
        return read_report(spark, path)

    def _write(self, df: DataFrame, path: str) -> dict[str, dict[str, str]]:
        """Write one section and return a mapping from each heading to its column name and data type."""
        visible_dtypes = {
            name: dtype for name, dtype in df.dtypes if name not in self.hidden
        }
        if self.order:
            df = df.orderBy(*self._sort_keys(df.columns))
        format_ts = spreadsheet_time if self.guard_times else timestamp_text
        cols = [
            format_ts(col(name)) if dtype == "timestamp_ntz" else name
            for name, dtype in visible_dtypes.items()
        ]
        headings = [
            self.labels.get(name) or format_heading(name) for name in visible_dtypes
        ]
        df.select(*cols).toDF(*headings).write.options(**CSV_OPTIONS).csv(path)
        return {
            label: {"name": name, "kind": dtype}
            for label, (name, dtype) in zip(headings, visible_dtypes.items())
        }

    def _sort_keys(self, columns: list[str]) -> list[Column | str]:
        """Return the configured sort keys, followed by all remaining columns as tie-breakers.

        Tie-breakers make the output deterministic and let the sort spread a skewed agent's rows across partitions.
        """
        sort_exprs = [
            desc_nulls_first(key[1:]) if key[0] == "-" else asc_nulls_last(key)
            for key in self.order
        ]
        sort_cols = {key.lstrip("-") for key in self.order}
        return [*sort_exprs, *[name for name in columns if name not in sort_cols]]


def read_report(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the current version of a report as DataFrames keyed by section title, restoring column names and types."""
    version = Versions(spark, path).current()
    sections = {}
    for title, columns in version.notes["sections"].items():
        raw_df = create_csv_text_reader(spark, list(columns)).csv(
            f"{version.path}/{title}"
        )
        renamed_df = raw_df.toDF(*[column["name"] for column in columns.values()])
        sections[title] = cast_decimals_to_double(
            renamed_df.select(
                *[_restore_column_type(**column) for column in columns.values()]
            )
        )
    return sections


def _restore_column_type(name: str, kind: str) -> Column | str:
    if kind == "string":
        return name
    raw_col = ltrim(name, lit("'")) if kind == "timestamp_ntz" else col(name)
    return raw_col.cast(kind).alias(name)
