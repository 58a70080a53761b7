import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from stockroute.llm import tokenizing
from stockroute.llm.packing import assemble_sequences, pack_documents
from stockroute.llm.perfect_hash import PerfectHashTable
from stockroute.llm.queries import TOKENIZER_FILE, stored_token_ids
from stockroute.llm.token_store import open_token_store, write_token_store
from stockroute.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, records
from tests.support import sample_extract_path


def tokenizer_path(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def text_digest(text):
    return int.from_bytes(
        xxhash.xxh64_digest((text or "").encode(), seed=42), "big", signed=True
    )


@pytest.fixture(scope="module")
def encode_plainly():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_path(), end_id=1, by_word=True)


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \t\n\x0b\x1c\x85\xa0́ Σİ1.~", "'s", "<|endoftext|>", "word"]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode_plainly, texts):
    ids, counts = encoder.encode(pa.array(["sliced off", *texts])[1:])
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == list(
        map(encode_plainly, texts)
    )


def test_word_cache_eviction_does_not_change_token_ids(
    encoder, encode_plainly, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 0)
    for text in ("one two", "two three"):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_plainly(text)


def test_whitespace_preserving_tokenizer_round_trips_with_ids_above_uint16():
    path = tokenizer_path("byte_bpe_50k.json")
    text = " Two  spaces\nand é"
    ids, _ = Encoder(path, end_id=70_000).encode(pa.array([text]))
    assert (
        ids[-1] == 70_000
        and Tokenizer.from_file(path).decode(ids[:-1].tolist()) == text
    )


@pytest.mark.parametrize("count", [0, 1, 2, 33, 20_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(count):
    keys = [b"%d" % i for i in range(2 * count + 5)]
    table = PerfectHashTable.from_bytes(
        PerfectHashTable.build(keys[:count], np.arange(count)).to_bytes()
    )
    found_mask, found_records = table.find(keys)
    assert found_mask.tolist() == [i < count for i in range(len(keys))]
    assert found_records.tolist() == sorted(table.records) == list(range(count))
    assert 64 * len(table.bits) <= 4 * count + 512


def test_edge_case_rows_are_stored_raw_in_key_order_and_retrievable_by_key(
    spark, tmp_path, odd_docs, encoder, encode_plainly, many_tasks
):
    store_dir = tmp_path / "a store"
    write_token_store(odd_docs, str(store_dir), encoder)
    (store_dir / "shards" / "000000-left-by-a-lost-executor.bin").write_bytes(
        b"\xff" * 10
    )
    store = open_token_store(spark, str(store_dir))

    sorted_rows = sorted(
        EDGE_CASE_ROWS,
        key=lambda row: (row[0] is not None, row[0], text_digest(row[1])),
    )
    raw_bytes = b"".join(
        (store_dir / name).read_bytes() for name in store.shards if name
    )
    assert np.frombuffer(raw_bytes, "<u2").tolist() == [
        token for row in sorted_rows for token in encode_plainly(row[1])
    ]

    read_tokens = store.reader()
    for index, (key, text, *_) in enumerate(sorted_rows):
        assert read_tokens(
            key, [row[0] for row in sorted_rows[:index]].count(key)
        ).tolist() == encode_plainly(text)
    assert read_tokens(999) is None and read_tokens(3, copy=1) is None
    keys_df = spark.createDataFrame([(3,), (999,), (3,), (20,), (None,)], "doc_id long")
    fetched = [
        (row["doc_id"], row["ids"])
        for row in records(store.fetch(keys_df).orderBy("start"))
    ]
    assert fetched == [(key, read_tokens(key).tolist()) for key in (None, 3, 3, 20)]


def test_report_matches_reference_encoding(
    spark, encode_plainly, empty_corpus, many_tasks
):
    corpus = sample_extract_path("sf0.001")
    docs = pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id").to_pylist()
    ids = [np.array(encode_plainly(doc["text"]), "<u4") for doc in docs]
    starts = [0, *accumulate(map(len, ids))]
    expected = [
        (doc["doc_id"], start, len(tokens), zlib.crc32(tokens))
        for doc, start, tokens in zip(docs, starts, ids)
    ]
    assert sorted(map(tuple, stored_token_ids(spark, corpus).collect())) == expected
    assert stored_token_ids(spark, empty_corpus).collect() == []


def test_duplicate_rows_are_numbered_consecutively_across_shards(
    spark, tmp_path, encoder, encode_plainly, many_tasks
):
    rows = [(None, "the same") if i % 2 else (i, prose(i, 2)) for i in range(800)]
    store = write_token_store(
        documents(spark, rows).repartition(16), str(tmp_path / "store"), encoder
    )
    catalog = pq.read_table(tmp_path / "store" / "catalog").to_pylist()
    duplicates = sorted(
        (row["shard"], row["offset"], row["copy"])
        for row in catalog
        if row["key"] is None
    )
    assert [copy for *_, copy in duplicates] == list(range(400)) and len(
        {shard for shard, *_ in duplicates}
    ) >= 3
    read_tokens = store.reader()
    assert (
        read_tokens(None, 399).tolist() == encode_plainly("the same")
        and read_tokens(None, 400) is None
    )


def test_stored_rows_with_duplicate_keys_are_packed_intact(
    spark, tmp_path, encoder, encode_plainly
):
    texts = [prose(seed, 5 * seed) for seed in range(1, 9)]
    store = write_token_store(
        documents(spark, [(7, text) for text in texts]),
        str(tmp_path / "store"),
        encoder,
    )
    stored_docs = store.documents(spark)
    packed_df = assemble_sequences(
        pack_documents(stored_docs, copy="copy"), store.fetch(stored_docs, col("copy"))
    )
    segments = [
        segment
        for row in records(packed_df)
        for segment in np.split(row["ids"], np.cumsum(row["segments"]))[:-1]
    ]
    assert sorted(segment.tolist() for segment in segments) == sorted(
        map(encode_plainly, texts)
    )
