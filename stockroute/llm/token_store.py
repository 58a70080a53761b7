"""Store a corpus as raw token ids, with a minimal perfect hash index for random access by document key.

A store is a directory containing:

- ``shards/*.bin``: raw little-endian 16-bit or 32-bit token ids, with the documents sorted by key.
- ``index/*.npz``: one ``PerfectHashTable`` per index partition, mapping a key to its shard, offset and length.
- ``catalog``: the same metadata as a Parquet table, used to list the keys.
- ``manifest.json``: the id dtype and the file names. It is written last and acts as the commit marker.

Each task attempt writes to a unique file name, and the manifest lists only the files of successful attempts.
A lost executor can therefore leave an orphaned file behind, but cannot corrupt the store.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import lru_cache, partial
from itertools import accumulate, pairwise
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from stockroute.llm.expressions import text_or_empty
from stockroute.llm.perfect_hash import PerfectHashTable
from stockroute.llm.tokenizing import Encoder
from stockroute.llm.workers import broadcast_model
from stockroute.operators.sequences import SLICE_COL, Sequences
from stockroute.storage import Location, materialize, store

KEYS_PER_INDEX_PART = 2**18
TEXT_BYTES_AT_ONCE = 8 * 2**20
IDS_PER_BATCH = 2**20

INDEX_RECORD_DTYPE = np.dtype(
    [("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u4")]
)
LOCATION_SCHEMA = "shard long, offset long, n_tokens long"
CATALOG_SCHEMA = f"key string, copy long, {LOCATION_SCHEMA}"


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> TokenStore:
    """Tokenize every row and write a new store at ``path``, which must be accessible to both Spark and PyArrow.

    Keys are integers or strings. A null or empty text is stored as just the end-of-document id. A null key sorts first
    and can be looked up like any other. Rows with duplicate keys are all stored, ordered by the ``xxhash64`` of their
    text and distinguished by the zero-based ``copy`` column. One shard is written per shuffle partition, and a skewed
    key can span several shards, even if its rows are identical.
    """
    spark = docs.sparkSession
    store_dir = Location(spark, path)
    sorted_docs = (
        docs.select(col(key).alias("key"), text_or_empty(text).alias("text"))
        .withColumns({"digest": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange("key", "digest", "origin")
        .sortWithinPartitions("key", "digest")
        .select(col("key").cast("string"), "text")
    )
    write_shard = partial(_write_shard, store_dir.uri, broadcast_model(spark, encoder))
    locations = materialize(
        sorted_docs.mapInArrow(
            write_shard, f"key string, {LOCATION_SCHEMA}, file string"
        )
    )
    by_key = Sequences(
        locations.withColumn(SLICE_COL, col("shard")), ("key",), ("offset",)
    ).running_sums(copy=lit(1))
    catalog = store(
        by_key.rows.withColumn("copy", col("copy") - 1), (store_dir / "catalog").path
    )

    shard_stats = catalog.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("ids"), F.count("*").alias("docs")
    )
    shards = {row.shard: row for row in shard_stats.collect()}
    ordered_shards = [
        shards.get(shard_id) for shard_id in range(max(shards, default=-1) + 1)
    ]
    num_parts = max(
        1,
        len(shards),
        math.ceil(sum(row.docs for row in shards.values()) / KEYS_PER_INDEX_PART),
    )
    by_part = (
        catalog.drop("file")
        .withColumn("part", _index_partition_id(num_parts))
        .groupBy("part")
    )
    index_files = dict(
        by_part.applyInArrow(
            _make_index_writer(store_dir.uri), "part long, file string"
        ).collect()
    )

    manifest = {
        "key": key,
        "key_type": docs.select(key).schema[0].dataType.simpleString(),
        "id_type": encoder.id_type,
        "shards": [row.file if row else None for row in ordered_shards],
        "starts": [0, *accumulate(row.ids if row else 0 for row in ordered_shards)],
        "index_parts": [index_files.get(part) for part in range(num_parts)],
    }
    (store_dir / "manifest.json").create(json.dumps(manifest))
    return open_token_store(spark, path)


def open_token_store(spark: SparkSession, path: str) -> TokenStore:
    store_dir = Location(spark, path)
    return TokenStore(store_dir.uri, **json.loads((store_dir / "manifest.json").read()))


class TokenStore(NamedTuple):
    """A committed token store. ``starts`` holds the global token offset of each of the ``shards``."""

    uri: str
    key: str
    key_type: str
    id_type: str
    shards: list[str | None]
    starts: list[int]
    index_parts: list[str | None]

    def documents(self, spark: SparkSession) -> DataFrame:
        """Return the key, ``copy`` and ``n_tokens`` of every stored document."""
        catalog = spark.read.schema(CATALOG_SCHEMA).parquet(
            f"{unquote(self.uri)}/catalog"
        )
        return catalog.select(
            col("key").cast(self.key_type).alias(self.key), "copy", "n_tokens"
        )

    def fetch(
        self, keys_df: DataFrame, copy: Column | int = 0, as_bytes: bool = False
    ) -> DataFrame:
        """Look up the keys in ``keys_df`` in the index and read their documents. Unknown keys are dropped.

        The result has the key, ``copy``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.
        With ``as_bytes``, ``ids`` is a single binary value of little-endian unsigned 32-bit integers.
        """
        requests = keys_df.select(
            col(self.key).cast("string").alias("key"),
            lit(copy).cast("long").alias("copy"),
        )
        ids_type = "binary" if as_bytes else "array<int>"
        return (
            requests.withColumn("part", _index_partition_id(len(self.index_parts)))
            .hint("rebalance", "part")
            .sortWithinPartitions("part")
            .mapInArrow(self._resolve, CATALOG_SCHEMA)
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                partial(self._read, as_bytes),
                f"key string, copy long, start long, n_tokens long, ids {ids_type}",
            )
            .select(
                col("key").cast(self.key_type).alias(self.key),
                "copy",
                "start",
                "n_tokens",
                "ids",
            )
        )

    def reader(self, cached_parts: int = 64) -> Callable[..., np.ndarray | None]:
        """Return a lookup function from a key and optional copy to token ids or None, for data loaders outside Spark."""
        load_table = lru_cache(cached_parts)(self._table)

        def lookup(key: int | str | None, copy: int = 0) -> np.ndarray | None:
            record_key = _encode_record_key(key, copy)
            signed_hash = int.from_bytes(
                xxhash.xxh64_digest(record_key, seed=42), "big", signed=True
            )
            _, records = load_table(signed_hash % len(self.index_parts)).find(
                [record_key]
            )
            return self._ids(*records[0].tolist()) if len(records) else None

        return lookup

    def _table(self, part: int) -> PerfectHashTable:
        if self.index_parts[part] is None:
            return PerfectHashTable.build([], np.empty(0, INDEX_RECORD_DTYPE))
        with _open_file(self.uri, self.index_parts[part]) as file:
            return PerfectHashTable.from_bytes(file.read())

    def _ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        with _open_file(self.uri, self.shards[shard]) as file:
            return np.frombuffer(
                file.read_at(count * itemsize, offset * itemsize), self.id_type, count
            )

    def _resolve(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_table = lru_cache(1)(self._table)
        for batch in batches:
            for requests in _split_batch(batch, np.diff(batch["part"].to_numpy()) != 0):
                found, records = load_table(requests["part"][0].as_py()).find(
                    _encode_record_keys(requests)
                )
                matched = requests.filter(found)
                locations = {
                    name: records[name].astype(np.int64)
                    for name in INDEX_RECORD_DTYPE.names
                }
                yield pa.record_batch(
                    {"key": matched["key"], "copy": matched["copy"], **locations}
                )

    def _read(
        self, as_bytes: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Read each document's token ids, coalescing reads of documents that are contiguous in a shard."""
        for batch in batches:
            shards, offsets, counts = (
                batch[name].to_numpy() for name in INDEX_RECORD_DTYPE.names
            )
            splits = (
                (np.diff(shards) != 0)
                | (np.diff(offsets) != counts[:-1])
                | (np.diff(offsets // IDS_PER_BATCH) != 0)
            )
            for chunk in _split_batch(batch, splits):
                shard = chunk["shard"][0].as_py()
                offset = chunk["offset"][0].as_py()
                bounds = np.concatenate([[0], np.cumsum(chunk["n_tokens"].to_numpy())])
                ids = self._ids(shard, offset, int(bounds[-1])).astype("<i4")
                if as_bytes:
                    buffers = [
                        None,
                        pa.py_buffer((4 * bounds).astype(np.int32)),
                        pa.py_buffer(ids),
                    ]
                    payloads = pa.Array.from_buffers(pa.binary(), len(chunk), buffers)
                else:
                    payloads = pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
                metadata = {
                    "start": self.starts[shard] + offset + bounds[:-1],
                    "n_tokens": chunk["n_tokens"],
                }
                yield pa.record_batch(
                    {
                        "key": chunk["key"],
                        "copy": chunk["copy"],
                        **metadata,
                        "ids": payloads,
                    }
                )


def _write_shard(
    uri: str, encoder: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    file_name = f"shards/{shard:06d}-{uuid.uuid4().hex}.bin"
    file = None
    offset = 0
    with ExitStack() as stack:
        for batch in batches:
            cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
            for docs in _split_batch(
                batch, np.diff(cumulative_bytes // TEXT_BYTES_AT_ONCE) != 0
            ):
                ids, counts = encoder.value.encode(docs["text"])
                file = file or stack.enter_context(_create_file(uri, file_name))
                file.write(ids.tobytes())
                locations = {
                    "shard": np.full(len(docs), shard),
                    "offset": offset + np.cumsum(counts) - counts,
                }
                metadata = {"n_tokens": counts, "file": pa.repeat(file_name, len(docs))}
                yield pa.record_batch({"key": docs["key"], **locations, **metadata})
                offset += len(ids)
    # Otherwise Arrow's memory pool retains the buffers for the lifetime of the worker.
    pa.default_memory_pool().release_unused()


def _make_index_writer(uri: str) -> Callable[[pa.Table], pa.Table]:
    def write_partition(entries: pa.Table) -> pa.Table:
        records = np.empty(len(entries), INDEX_RECORD_DTYPE)
        for field in INDEX_RECORD_DTYPE.names:
            records[field] = entries[field].to_numpy()
        part = entries["part"][0].as_py()
        file_name = f"index/{part:06d}-{uuid.uuid4().hex}.npz"
        with _create_file(uri, file_name) as file:
            file.write(
                PerfectHashTable.build(_encode_record_keys(entries), records).to_bytes()
            )
        return pa.table({"part": [part], "file": [file_name]})

    return write_partition


def _encode_record_key(key: int | str | None, copy: int) -> bytes:
    return (f"{copy}" if key is None else f"{copy}:{key}").encode()


def _encode_record_keys(rows: pa.RecordBatch | pa.Table) -> Iterator[bytes]:
    return map(_encode_record_key, rows["key"].to_pylist(), rows["copy"].to_pylist())


def _index_partition_id(num_parts: int) -> Column:
    """Hash-partition on the key that ``_encode_record_key`` produces. Spark's ``xxhash64`` is XXH64 with seed 42."""
    return pmod(xxhash64(concat_ws(":", "copy", "key")), lit(num_parts))


def _split_batch(
    batch: pa.RecordBatch, split_after: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch after each row for which ``split_after`` is true."""
    bounds = [0, *(np.flatnonzero(split_after) + 1).tolist(), len(batch)]
    return (
        batch.slice(start, end - start)
        for start, end in pairwise(bounds)
        if end > start
    )


def _create_file(uri: str, file_name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(f"{uri}/{file_name}")
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None)


def _open_file(uri: str, file_name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(f"{uri}/{file_name}")
    return fs.open_input_file(path)
