from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from stockroute.concurrency import map_concurrently
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_document_table,
    prose,
    records,
    write_corpus,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # The email address and the low-quality text are synthetic test data.
    injected_rows = [
        (100, prose(100, 3000)),
        (101, prose(100, 3000) + " Postscript."),
        (102, prose(102) + " Write to someone@mail.example today."),
        (103, prose(103).replace(" ", " | ")),
    ]
    corpus_path = write_corpus(
        tmp_path, [*EDGE_CASE_ROWS, *injected_rows], clashing=True
    )
    pieces = records(corpus_pipeline.run(spark, corpus_path, str(tmp_path / "out")))
    tables = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.schema.names == build_document_table([], clashing=True).schema.names
        for table in tables
    )

    filtered, deduplicated, sanitised, mixed = (
        Counter(table["doc_id"].to_pylist()) for table in tables
    )
    assert filtered == Counter([-(2**63), 8, 20, 21, 21, 22, 22, None, 100, 101, 102])
    assert deduplicated == sanitised == filtered - Counter([21, 101])
    assert sanitised < mixed <= sanitised + sanitised
    (masked_row,) = [row for row in tables[2].to_pylist() if row["doc_id"] == 102]
    assert masked_row["text"] == prose(102) + " Write to [EMAIL] today." and masked_row[
        "n_chars"
    ] == len(masked_row["text"])
    packed_words = Counter(word for piece in pieces for word in piece["text"].split())
    assert packed_words == Counter(
        word for text in tables[3]["text"].to_pylist() for word in text.split()
    )


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_each_stage_handles_edge_case_rows_in_isolation(spark, odd_docs, odd_corpus):
    def count_output_rows(stage) -> Counter:
        return Counter(
            (row["doc_id"], row["text"])
            for row in records(stage(spark, odd_docs, odd_corpus))
        )

    input_rows = Counter(row[:2] for row in EDGE_CASE_ROWS)
    non_blank = Counter(
        {
            row: count
            for row, count in input_rows.items()
            if (row[1] or "").encode().split()
        }
    )
    filtered, deduplicated, sanitised, mixed, packed = map_concurrently(
        spark, count_output_rows, dict(corpus_pipeline.STAGES).values()
    )
    assert filtered == Counter(
        {row: count for row, count in non_blank.items() if len(row[1].split()) >= 50}
    )
    assert (
        non_blank.keys() < deduplicated.keys()
        and deduplicated.total() == len(non_blank) + 1
    )
    assert sanitised == input_rows
    assert non_blank < mixed <= non_blank + non_blank
    assert (
        [doc_id for doc_id, _ in non_blank - packed]
        == [8]
        == list({doc_id for doc_id, _ in packed - non_blank})
    )
