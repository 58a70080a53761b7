"""Pack documents into training sequences of several allowed lengths, using variable-sized best-fit bin packing.

Only documents that exceed the maximum sequence length are split. The pieces are hash-partitioned into groups of a few
thousand, each representative of the corpus's length distribution and packed independently. See Kang and Park,
"Algorithms for the variable sized bin packing problem" (2003), and Ding et al., "Fewer truncations improve language
modeling" (2024).
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stockroute.llm.expressions import (
    indices,
    find_matches,
    integer_divide,
    text_or_empty,
    word_count,
)
from stockroute.llm.identity import row_identity, assign_copy_numbers, join_source_rows
from stockroute.llm.mixing import MixtureConfig, assign_schedule_slots
from stockroute.storage import materialize

PIECES_PER_GROUP = 4096

# A mixture is packed in windows of about this many tokens, each of which approximates the overall source proportions.
TOKENS_PER_WINDOW = 2**18
IDS_PER_WINDOW = 2**32


def compute_sequence_costs(
    lengths: Iterable[int], overhead: float = 64, attention_span: float = 16_384
) -> dict[int, float]:
    """Return the cost of training on one sequence of each length, including padding, in token units.

    Every sequence has a fixed ``overhead``. ``attention_span`` is the length at which the quadratic attention cost
    equals the linear cost.
    """
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


DEFAULT_COSTS = compute_sequence_costs([512, 1024, 2048, 4096, 8192])


def pack_documents(
    docs: DataFrame,
    length: str = "n_tokens",
    *,
    key: str = "doc_id",
    copy: str | None = None,
    stretch: str | None = None,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pieces_per_group: int = PIECES_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of every document to exactly one sequence. ``costs`` maps each allowed length to its cost.

    Returns one row per piece: ``n_tokens`` tokens of document ``key``, beginning at ``start``, are placed at ``offset``
    in sequence ``sequence_id`` of length ``capacity``. ``whole`` is true if the piece is the entire document.
    Sequence ids are unique but not consecutive.

    Documents with a null or non-positive length produce no pieces. Rows with duplicate keys, including null, are all
    packed and distinguished by ``copy``. If a column already numbers them, as in a token store, pass it as ``copy`` so
    that the pieces refer to the same rows. Pieces of equal length are placed in key order.

    To preserve a training order, pass as ``stretch`` a column that numbers its windows, each with a bounded token
    count. Pieces then stay in their window, sequence ids increase with it, and copies of a piece never share a sequence.
    """
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one sequence length, and only positive ones")
    max_length, costs = max(costs), dict(costs)
    columns = [col(key).alias("key"), col(length).cast("long").alias("length")]
    columns.append((col(stretch) if stretch else lit(0)).cast("long").alias("stretch"))
    lengths = (
        docs.select(*columns, col(copy).alias("copy"))
        if copy
        else assign_copy_numbers(docs.select(*columns), "key")
    )
    starts = transform(
        indices(integer_divide(col("length") + max_length - 1, max_length)),
        lambda i: i * max_length,
    )
    pieces = materialize(
        lengths.withColumn("start", explode(starts))
        .withColumn("n_tokens", least(col("length") - col("start"), lit(max_length)))
        .select(
            "key",
            "copy",
            "start",
            "n_tokens",
            (col("length") <= max_length).alias("whole"),
            "stretch",
        )
    )
    if stretch:
        group = col("stretch")
        sequence_id = col("group") * IDS_PER_WINDOW + col("place.bin")
        labels = transform(
            "piece", lambda piece: xxhash64(piece["key"], piece["start"])
        )
    else:
        num_groups = max(1, math.ceil(pieces.count() / pieces_per_group))
        group = pmod(xxhash64(lit(seed), "key", "copy", "start"), lit(num_groups))
        sequence_id = col("place.bin") * num_groups + col("group")
        labels = lit(None).cast("array<long>")
    longest_first = sort_array(
        collect_list(struct((-col("n_tokens")).alias("order"), *pieces.columns))
    )

    @arrow_udf("array<struct<bin: long, capacity: long, offset: long>>")
    def pack_groups(size_batch: pa.Array, label_batch: pa.Array) -> pa.Array:
        placements = [
            find_cheapest_packing(
                group_sizes.as_py(), costs, group_labels.as_py()
            ).places()
            for group_sizes, group_labels in zip(size_batch, label_batch)
        ]
        return pa.array(
            placements,
            pa.list_(
                pa.struct(
                    [(name, pa.int64()) for name in ("bin", "capacity", "offset")]
                )
            ),
        )

    return (
        pieces.groupBy(group.alias("group"))
        .agg(longest_first.alias("piece"))
        .withColumn("place", pack_groups("piece.n_tokens", labels))
        .select("group", inline(arrays_zip("piece", "place")))
        .select(
            col("piece.key").alias(key),
            *[f"piece.{name}" for name in ("copy", "start", "n_tokens", "whole")],
            sequence_id.alias("sequence_id"),
            "place.capacity",
            "place.offset",
        )
    )


def pack_texts(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Run ``pack_documents`` with words as tokens and add each piece's ``text``. Texts without words are dropped."""
    lengths = docs.select(
        row_identity(key), word_count(text_or_empty(text)).alias("n_tokens")
    )
    return _join_texts(
        pack_documents(lengths, key="identity", **options), docs, key, text
    )


def pack_mixed_texts(
    mixed_docs: DataFrame,
    config: MixtureConfig,
    *,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    costs: Mapping[int, float] = DEFAULT_COSTS,
    tokens_per_stretch: int = TOKENS_PER_WINDOW,
) -> DataFrame:
    """Like ``pack_texts``, for the output of ``mix_texts`` with ``config``. Sequence ids follow the mixture schedule."""
    sizes = mixed_docs.select(
        row_identity(key),
        col(source).alias("source"),
        word_count(text_or_empty(text)).alias("size"),
    )
    window_id = integer_divide(
        col("slot"), max(tokens_per_stretch // config.block_size, 1)
    )
    scheduled = assign_schedule_slots(sizes, config, key="identity").withColumn(
        "stretch", window_id
    )
    placements = pack_documents(
        scheduled, "size", key="identity", copy="copy", stretch="stretch", costs=costs
    )
    return _join_texts(placements, mixed_docs, key, text, source)


def _join_texts(
    placements: DataFrame, docs: DataFrame, key: str, text: str, *passthrough_cols: str
) -> DataFrame:
    full_text = col("row")[text]
    words_with_whitespace = find_matches(full_text, r"\G\s*+\S++\s*+")
    sliced_text = array_join(
        F.slice(
            words_with_whitespace,
            col("start").cast("int") + 1,
            col("n_tokens").cast("int"),
        ),
        "",
    )
    piece_text = when(col("whole"), full_text).otherwise(sliced_text)
    columns = [
        *placements.columns[1:],
        *[col("row")[name].alias(name) for name in passthrough_cols],
        piece_text.alias(text),
    ]
    return join_source_rows(placements, docs, key).select(
        col("identity.id").alias(key), *columns
    )


def assemble_sequences(
    placements: DataFrame,
    docs: DataFrame,
    *,
    key: str = "doc_id",
    ids: str = "ids",
    pad_id: int = 0,
) -> DataFrame:
    """Build packed sequences from ``placements`` and ``docs``, which has the token ``ids`` per ``key`` and ``copy``.

    Each sequence's ``ids`` are padded to its capacity. ``segments`` lists the piece lengths, for attention masks.
    """
    tokens = docs.select(
        col(key).alias("of_key"),
        col("copy").alias("of_copy"),
        col(ids).alias("all_ids"),
    )
    join_condition = col(key).eqNullSafe(col("of_key")) & (
        col("copy") == col("of_copy")
    )
    piece_ids = F.slice(
        "all_ids", col("start").cast("int") + 1, col("n_tokens").cast("int")
    )
    unpadded_ids = flatten("pieces.ids")
    padding = array_repeat(
        lit(pad_id), (col("capacity") - F.size(unpadded_ids)).cast("int")
    )
    return (
        placements.join(tokens, join_condition)
        .groupBy("sequence_id", "capacity")
        .agg(
            sort_array(
                collect_list(struct("offset", "n_tokens", piece_ids.alias("ids")))
            ).alias("pieces")
        )
        .select(
            "sequence_id",
            concat(unpadded_ids, padding).alias("ids"),
            col("pieces.n_tokens").alias("segments"),
        )
    )


class PackingResult(NamedTuple):
    """The bin and offset of each item, the capacity of each bin, and the total cost."""

    bins: list[int]
    offsets: list[int]
    capacities: list[int]
    cost: float

    def places(self) -> list[tuple[int, int, int]]:
        return [
            (bin_id, self.capacities[bin_id], offset)
            for bin_id, offset in zip(self.bins, self.offsets)
        ]


def find_cheapest_packing(
    sizes: Sequence[int],
    costs: Mapping[int, float],
    labels: Sequence[int] | None = None,
) -> PackingResult:
    """Pack ``sizes``, given in descending order, once per minimum bin capacity and return the cheapest result.

    The capacity with the lowest cost per token is not the best if the items fill it poorly, e.g. items of size 600 in
    bins of 1,024. Items with equal ``labels`` never share a bin.
    """
    packings = (
        _pack_best_fit(sizes, labels or range(len(sizes)), costs, min_capacity)
        for min_capacity in sorted(costs)
    )
    return min(packings, key=lambda packing: packing.cost)


def _pack_best_fit(
    sizes: Sequence[int],
    labels: Sequence[int],
    costs: Mapping[int, float],
    min_capacity: int,
) -> PackingResult:
    """Place each item in the bin, of any capacity, where it leaves the least free space, then downsize the bins.

    A new bin gets the capacity with the lowest cost per token, counting only the tokens that remain to fill it.
    """
    allowed_capacities = sorted(costs)
    open_bins, loads, bins, offsets = [], [], [], []
    remaining_tokens, bin_labels = sum(sizes), set()
    for size, label in zip(sizes, labels):
        best_index = bisect_left(open_bins, (size, 0))
        while (
            best_index < len(open_bins)
            and (open_bins[best_index][1], label) in bin_labels
        ):
            best_index += 1
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            candidates = allowed_capacities[
                bisect_left(allowed_capacities, max(size, min_capacity)) :
            ]
            _, free_space = min(
                (costs[capacity] / min(capacity, remaining_tokens), capacity)
                for capacity in candidates
            )
            bin_id = len(loads)
            loads.append(0)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
        bin_labels.add((bin_id, label))
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
    capacities = [
        min(allowed_capacities[bisect_left(allowed_capacities, load) :], key=costs.get)
        for load in loads
    ]
    return PackingResult(bins, offsets, capacities, sum(map(costs.get, capacities)))
