"""Mix sources to target weights, ordered so that every contiguous window approximates the overall mixture.

The mixture is a sequence of slots, each holding one block of tokens. A slot's source is chosen by mapping its
golden-ratio point through the cumulative weights. A source's n-th slot gets the n-th block of its shuffled documents.
No step collects a source, the list of sources or the schedule onto a single node.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from stockroute.llm.expressions import (
    WORD_PATTERN,
    indices,
    integer_divide,
    text_or_empty,
    uniform,
    word_count,
)
from stockroute.llm.identity import row_identity, assign_copy_numbers, join_copy_numbers
from stockroute.llm.spreading import (
    null_safe_key,
    get_bucket_count,
    skew_safe_lookup,
    running_total,
)
from stockroute.operators.sequences import add_row_number
from stockroute.storage import materialize

INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings: sample ``volume`` times the corpus's token count, with at most ``max_epochs`` per source."""

    volume: float = 1.0
    max_epochs: float = 4.0
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self):
        if self.volume < 0 or self.max_epochs <= 0 or self.block_size < 1:
            raise ValueError(f"Not a possible mix: {self}")


@dataclass(frozen=True)
class MixturePlan:
    """The result of ``plan_mixture``, with methods that return the schedule and per-document token usage."""

    docs: DataFrame
    sources: DataFrame
    recipe: MixtureConfig
    key: str

    def pieces(self) -> DataFrame:
        """Return one row per chunk: ``length`` tokens of a document from ``start``, placed at ``offset`` in ``slot``.

        Slots are numbered consecutively from 0. Each holds ``block_size`` tokens, except the last of each source.
        """
        return self._pieces().drop("size").withColumnRenamed("key", self.key)

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and tokens ``taken``, with its source's ``source_size`` and ``target``.

        ``first_slot`` is the first slot that contains the document, or null if it is never sampled.
        """
        by_document = self._pieces().groupBy(null_safe_key("key").alias("box"), "copy")
        token_usage = by_document.agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        targets = self.sources.select("source", "source_size", "target")
        docs = skew_safe_lookup(self.docs, targets, "source", struct("key", "copy"))
        return (
            docs.withColumn("box", null_safe_key("key"))
            .join(token_usage, ["box", "copy"], "left")
            .fillna({"taken": 0})
            .select(
                col("key").alias(self.key),
                "copy",
                "size",
                "source_size",
                "target",
                "taken",
                "first_slot",
            )
        )

    def ends(self) -> DataFrame:
        """Return the cutoff for each null-safe ``source`` key.

        The cutoff is the ``epoch`` and ``draw`` (shuffle position) of the last document that is at least half sampled.
        """
        epoch_usage = (
            self._pieces()
            .groupBy("source", "key", "copy", "epoch", "size")
            .agg(F.sum("length").alias("taken"))
        )
        sort_key = struct("epoch", _shuffle_position(self.recipe).alias("draw"))
        included = epoch_usage.where(2 * col("taken") >= col("size"))
        return (
            included.groupBy(null_safe_key("source").alias("source"))
            .agg(F.max(sort_key).alias("end"))
            .select("source", "end.*")
        )

    def _pieces(self) -> DataFrame:
        block_size = self.recipe.block_size
        block_start = col("block") * block_size
        chunk_start = greatest("before", block_start)
        chunk_end = least(
            col("before") + col("size"), block_start + block_size, "quota"
        )
        return (
            _explode_blocks(self.docs, self.recipe)
            .join(_build_schedule(self.sources, self.recipe), ["source", "block"])
            .where(chunk_end > chunk_start)
            .select(
                "slot",
                (chunk_start - block_start).alias("offset"),
                col("source.value").alias("source"),
                "key",
                "copy",
                "epoch",
                "size",
                (chunk_start - col("before")).alias("start"),
                (chunk_end - chunk_start).alias("length"),
            )
        )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    *,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> MixturePlan:
    """Plan a mixture from each document's token count (``size``) and the ``weight`` of each ``source`` in ``weights``.

    The token budget is split by weight. Any share that a source cannot supply within ``max_epochs`` is redistributed to
    the others. Each source contributes exactly its target, rounded to a whole token, and is reshuffled every epoch.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and duplicate weights are
    summed. A null or negative size counts as 0. Rows with duplicate keys are separate documents, distinguished by
    ``copy``. Ties in shuffle position are broken by key and copy. A document longer than a block continues in its
    source's next slots.
    """
    token_count = greatest(col(size).cast("long"), lit(0))
    doc_sizes = docs.select(
        col(key).alias("key"),
        null_safe_key(source).alias("source"),
        token_count.alias("size"),
    )
    doc_sizes = materialize(assign_copy_numbers(doc_sizes, "key"))
    size_rows = doc_sizes.select("source", "size", lit(0.0).alias("weight"))
    weight_rows = weights.select(
        null_safe_key("source"),
        lit(0),
        greatest(col("weight").cast("double"), lit(0.0)),
    )
    sources = materialize(
        size_rows.union(weight_rows)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
    )
    return MixturePlan(doc_sizes, _allocate_token_targets(sources, config), config, key)


def mix_texts(
    docs: DataFrame,
    weights: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    *,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Repeat each row as many times as ``plan_mixture`` samples it, counting words as tokens.

    Rows are never split, and rows without words are dropped. The document that straddles a source's target is included
    if at least half of it is sampled.
    """
    sizes = docs.select(
        row_identity(key),
        col(source).alias("source"),
        word_count(text_or_empty(text)).alias("size"),
    )
    plan = plan_mixture(sizes, weights, config, key="identity")
    # Each row compares its own shuffle position with its source's cutoff, which avoids shuffling the texts.
    rows = join_copy_numbers(plan.docs.selectExpr("key AS identity", "copy"), docs, key)
    rows = rows.select(
        col("identity").alias("key"),
        "copy",
        "row",
        null_safe_key(f"row.{source}").alias("source"),
    )
    with_cutoffs = skew_safe_lookup(
        rows.where(col("row")[text].rlike(WORD_PATTERN)),
        plan.ends(),
        "source",
        struct("key", "copy"),
    )
    repeat_count = col("epoch") + (_shuffle_position(config) <= col("draw")).cast("int")
    return with_cutoffs.select("row", explode(indices(repeat_count))).select("row.*")


def assign_schedule_slots(
    mixed_docs: DataFrame,
    config: MixtureConfig,
    *,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Rebuild the schedule for a mixture of whole documents, returning ``key``, ``copy``, ``size`` and ``slot``.

    Tables are unordered, but the order can be derived from the rows. A key's n-th ``copy`` belongs to the n-th epoch,
    with the same shuffle position as when it was mixed, and each source's quota is its total token count. ``slot`` is
    the slot of the document's first token.
    """
    rows = mixed_docs.select(
        col(key).alias("key"), null_safe_key(source).alias("source"), "size"
    ).where(col("size") > 0)
    rows = materialize(assign_copy_numbers(rows, "key"))
    num_epochs = math.ceil(config.max_epochs)
    repeat_index = col("copy")
    epoch_columns = {
        "repeat": repeat_index,
        "epoch": (repeat_index % num_epochs).cast("int"),
        "copy": integer_divide(repeat_index, num_epochs),
    }
    sources = materialize(rows.groupBy("source").agg(F.sum("size").alias("quota")))
    return (
        _add_token_offsets(rows.withColumns(epoch_columns), config)
        .withColumn("block", integer_divide(col("before"), config.block_size))
        .join(_build_schedule(sources, config), ["source", "block"])
        .select(col("key").alias(key), col("repeat").alias("copy"), "size", "slot")
    )


def assign_cyclic_weights(
    docs: DataFrame, weights: tuple[float, ...], source: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the distinct sources in ``docs``, ordered by name with nulls last."""
    sources = docs.select(
        col(source).isNull().alias("unnamed"), col(source).alias("source")
    ).distinct()
    ranked = add_row_number(sources, [], ["unnamed", "source"], "place")
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def golden_stride(slot_count: int) -> int:
    """Return a stride that is coprime with ``slot_count`` and close to ``slot_count`` divided by the golden ratio.

    The stride visits every residue once, snapping the golden-ratio points to a grid so that each source gets exactly
    its share of the slots. The sum of the continued fraction's partial quotients bounds the discrepancy, so the nearby
    stride with the smallest sum is chosen.
    """

    def partial_quotient_sum(stride: int) -> float:
        dividend, total = slot_count, 0
        while stride:
            total += dividend // stride
            dividend, stride = stride, dividend % stride
        return total if dividend == 1 else math.inf

    ideal = round(slot_count * INVERSE_GOLDEN_RATIO)
    search_radius = min(128, 6 + slot_count // 1000)
    candidates = range(max(1, ideal - search_radius), ideal + search_radius + 1)
    return min(
        candidates,
        key=lambda stride: (partial_quotient_sum(stride), abs(stride - ideal)),
    )


def _allocate_token_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each source's token ``target`` and integer ``quota`` using water-filling.

    The tokens per unit of weight increase until the uncapped sources cover the shortfall of the capped ones.
    """
    max_tokens = col("source_size") * float(config.max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = col("weight") * tokens_per_weight >= max_tokens
        remaining_budget = F.sum("source_size") * float(config.volume) - F.sum(
            when(is_capped, max_tokens).otherwise(0.0)
        )
        (next_tokens_per_weight,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            break
        tokens_per_weight = next_tokens_per_weight
    target = least(max_tokens, col("weight") * tokens_per_weight)
    return sources.withColumns(
        {
            "target": target,
            "quota": least(F.round(target).cast("long"), floor(max_tokens)),
        }
    )


def _build_schedule(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each ``slot`` with its ``source``, that source's ``quota``, and the index of the ``block`` it reads."""
    spark = sources.sparkSession
    block_count = integer_divide(
        col("quota") + config.block_size - 1, config.block_size
    )
    source_blocks = sources.select(
        "source", "quota", block_count.alias("blocks")
    ).where(col("blocks") > 0)
    source_count, slot_count = source_blocks.agg(
        count("*"), coalesce(F.sum("blocks"), lit(0))
    ).first()

    # Bin the range join, with at least one bin per source, so each point is compared with only a few source ranges.
    bin_width = slot_count // max(source_count, get_bucket_count(spark)) + 1
    cumulative = running_total(
        source_blocks, [], uniform(config.seed, "source"), ["source"], col("blocks")
    )
    low = col("before")
    high = col("before") + col("blocks") - 1
    binned_ranges = cumulative.withColumn(
        "cell",
        explode(
            sequence(integer_divide(low, bin_width), integer_divide(high, bin_width))
        ),
    )

    point = (
        col("id").cast("decimal(19,0)") * golden_stride(slot_count) % max(slot_count, 1)
    ).cast("long")
    slots = (
        spark.range(slot_count)
        .select(
            col("id").alias("slot"),
            point.alias("point"),
            integer_divide(point, bin_width).alias("cell"),
        )
        .join(binned_ranges, "cell")
        .where(col("point").between(low, high))
        .select("slot", "source", "quota")
    )
    ranked = running_total(
        materialize(slots),
        ["source"],
        col("slot") / max(slot_count, 1),
        ["slot"],
        lit(1),
    )
    return ranked.select("slot", "source", "quota", col("before").alias("block"))


def _shuffle_position(config: MixtureConfig) -> Column:
    """Return a document's pseudorandom position, from 0 to 1, within an epoch."""
    return uniform(config.seed, "epoch", "key", "copy")


def _add_token_offsets(doc_epochs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``before``, each document's token offset within its source's concatenated epochs."""
    position = (col("epoch") + _shuffle_position(config)) / math.ceil(config.max_epochs)
    return running_total(
        doc_epochs, ["source"], position, ["epoch", "key", "copy"], col("size")
    ).drop("total")


def _explode_blocks(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Explode each non-empty document into one row per epoch and per ``block`` that it overlaps."""
    epochs = sequence(lit(0), lit(math.ceil(config.max_epochs) - 1))
    with_offsets = _add_token_offsets(
        docs.where(col("size") > 0).withColumn("epoch", explode(epochs)), config
    )
    first_block = integer_divide(col("before"), config.block_size)
    last_block = integer_divide(col("before") + col("size") - 1, config.block_size)
    return with_offsets.withColumn("block", explode(sequence(first_block, last_block)))
