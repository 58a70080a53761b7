"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """row identity copy key size shard slot tree fingerprint quality spans sanitised language before total
    bucket position salt length n_tokens start offset group term host cohort times weight digest dotted.name licenses
    n_words text_key candidates words count share rank part cluster distance point vector""".split()


def prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random words and English stop words, with about forty words per line."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        random_word = "".join(rng.choices("bdfgklmnprstvaeiou", k=rng.randint(5, 8)))
        separator = (
            ".\n" if position % 40 == 39 else ". " if position % 10 == 9 else " "
        )
        return (
            rng.choice(["the", "of", "and", "with"])
            if position % 4 == 1
            else random_word
        ) + separator

    return "".join(map(generate_word, range(num_words))).strip()


def build_document_table(rows: Iterable[tuple], clashing: bool = False) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows_with_length],
        DOCUMENT_SCHEMA,
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return table


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    return spark.createDataFrame(build_document_table(rows, clashing))


def write_corpus(directory: Path, rows: Iterable[tuple], clashing: bool = False) -> str:
    pq.write_table(
        build_document_table(rows, clashing), directory / "documents.parquet"
    )
    return str(directory)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def spark_hash(*parts: bytes) -> int:
    """Reproduce Spark's multi-column ``xxhash64``, where each value's hash seeds the next."""
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Zwölf 𝒜 ÉCOLE naïve é İ 語言。\x1c x",
    "1234 --- 5678",
    "a b c a b c a b c\na b c a b c a b c\n\n- a list...\r\n",
    "x" * 50_000,
    prose(1, 30_000),
]

# The edge-case texts, plus nulls in every column, ties, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    *[
        (doc_id, text, "en", f"source{doc_id % 2}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ],
    (None, prose(2), "en", "source0"),
    (None, None, None, None),
    (20, prose(3), None, None),
    (21, prose(4), "en", "source1"),
    (21, prose(4), "en", "source1"),
    (22, prose(5), "en", "source1"),
    (22, prose(6), "en", "source0"),
    (-(2**63), prose(7), "en", ""),
]
