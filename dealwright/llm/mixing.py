"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in a seeded random order and split into blocks with a fixed
word count. The source's target determines an exact block quota. A binary tree over the output
shards splits all source quotas at each node by sampling without replacement, so each shard gets an
unbiased mix and the totals stay exact. Each shard then takes its own range of each source's
permuted blocks and shuffles its documents. No task needs more than one source slice or one shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from dealwright.llm.batches import positions_in_rows
from dealwright.llm.expressions import text_or_empty, with_struct_fields, split_words
from dealwright.session import materialize

# Word offsets are computed over 2^12 hash slices per source.
SLICE_BITS = 12

# NumPy's sampler requires fewer than a billion items, so larger mixes use larger blocks.
MAX_BLOCKS = 5 * 10**8

# Primes larger than any block count, so multiplying by one modulo that count is a permutation.
STRIDES = np.array([1_000_000_007, 2_147_483_647, 2_654_435_761, 4_294_967_291])


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``budget`` times the corpus size, up to ``max_epochs`` per source."""

    budget: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 1024
    shard_words: int = 2**20
    seed: int = 0


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([*map(float, weights.values())])
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(default))


def cycling_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([*map(float, weights)])[source_index % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    settings: MixSettings = MixSettings(),
    shard_column: str | None = None,
) -> DataFrame:
    """Return each input row, unchanged, once for each time it is sampled (see `mix_report`).

    Each shard's rows are contiguous and randomly ordered. If given, ``shard_column`` is added or
    overwritten with the shard ID, so the output can be partitioned by shard on write.
    """
    sampled_df = _assign_documents_to_shards(docs, weight, settings).filter(
        col("shard").isNotNull()
    )
    keyed_df = docs.select(_document_join_key(settings), struct("*").alias("row"))
    output_row = (
        col("row").withField(shard_column, col("shard")) if shard_column else col("row")
    )
    return (
        keyed_df.join(sampled_df.select("identity", "shard", "epoch"), "identity")
        .repartition("shard")
        .sortWithinPartitions("shard", xxhash64("identity", "epoch"))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def mix_report(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``shards`` per row.

    Sizes are in words. The budget is split across sources by ``weight``, an expression over
    ``source``. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight. Documents are sampled whole regardless of length, and none repeats
    until its source is exhausted. A source therefore misses its target by at most half a document.

    Null sources are grouped as one source. Null or empty text has size 0 and is never sampled. Rows
    with the same ID, source and text (null-safe) are sampled together. The result depends on those
    three columns and the seed, not on other columns or partitioning. Empty input returns no rows.
    """
    assignments_df = _assign_documents_to_shards(docs, weight, settings)
    return (
        assignments_df.groupBy("identity", "copies", "size", "source_size", "target")
        .agg(sort_array(collect_list("shard")).alias("shards"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .withColumn("taken", col("size") * size("shards"))
        .select("identity.doc_id", "size", "source_size", "target", "taken", "shards")
    )


def compute_source_targets(
    source_sizes_df: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Add ``target`` to a DataFrame with one row per ``source`` and its ``source_size``.

    Uses water-filling: sources reach their caps in order of size-to-weight ratio. Assuming only the
    first i are capped gives a candidate level (words per unit of weight) for the remaining sources,
    and the actual level is the maximum candidate.
    """
    cap = settings.max_epochs * col("source_size").cast("double")
    window = Window.orderBy(
        try_divide("source_size", "weight").asc_nulls_last(), "source"
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    budget = settings.budget * F.sum("source_size").over(full_window)
    remaining_words = budget - zeroifnull(F.sum(cap).over(preceding_window))
    remaining_weight = F.sum("weight").over(full_window) - zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    return (
        source_sizes_df.withColumn("weight", greatest(weight, lit(0.0)))
        .withColumn("level", zeroifnull(try_divide(remaining_words, remaining_weight)))
        .withColumn(
            "target", least(cap, col("weight") * F.max("level").over(full_window))
        )
        .drop("weight", "level")
    )


def split_quotas(
    quotas: np.ndarray, num_shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard ID in ``shard_range`` with its per-source draw offsets and counts.

    A node's split depends only on the seed and its position in the tree, so tasks that process
    different shards get consistent results without coordination.
    """

    def split_node(
        low: int, high: int, offsets: np.ndarray, counts: np.ndarray
    ) -> Iterator:
        if high <= shard_range.start or low >= shard_range.stop:
            return
        if high - low == 1:
            yield low, offsets, counts
            return
        mid = (low + high) // 2
        left_capacity = total * mid // num_shards - total * low // num_shards
        rng = np.random.default_rng([seed % 2**64, low, high])
        left_counts = rng.multivariate_hypergeometric(counts, left_capacity)
        yield from split_node(low, mid, offsets, left_counts)
        yield from split_node(mid, high, offsets + left_counts, counts - left_counts)

    total = int(quotas.sum())
    return split_node(0, num_shards, np.zeros_like(quotas), quotas)


def _document_join_key(settings: MixSettings) -> Column:
    """Build a null-safe join key that also sorts documents in a seeded random order."""
    doc_hash = xxhash64(
        lit(settings.seed), "doc_id", isnull("source"), "source", "text"
    )
    return struct(doc_hash.alias("lot"), "doc_id").alias("identity")


def _assign_documents_to_shards(
    docs: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Return one row per document draw, and one with a null shard for each unsampled document."""
    word_count = size(split_words(text_or_empty())).cast("long")
    distinct_df = materialize(
        docs.groupBy(_document_join_key(settings), "source", word_count.alias("size"))
        .agg(count("*").alias("copies"))
        .withColumn("words", col("size") * col("copies"))
    )
    source_sizes_df = distinct_df.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    sources_df = materialize(
        compute_source_targets(source_sizes_df, weight, settings).withColumn(
            "source_no", row_number().over(Window.orderBy("source")).cast("long") - 1
        )
    )
    blocks_df, block_words = _assign_blocks_to_shards(sources_df, settings)
    offsets_df = _with_midpoint_offset(distinct_df, sources_df)
    join_condition = (
        (col("source_no") == col("drawn_source"))
        & (expr(f"middle DIV {block_words}") == col("block"))
        & (col("epoch") * col("source_size") + col("middle") < col("target"))
        & (col("size") > 0)
    )
    return offsets_df.join(blocks_df, join_condition, "left")


def _with_midpoint_offset(docs: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Add the source columns and ``middle``, each document's midpoint word offset in its source."""
    source_key = struct("source").alias("origin")
    slice_id = shiftright("identity.lot", 64 - SLICE_BITS).alias("slice")
    keyed_df = with_struct_fields(docs, struct(source_key, slice_id)).drop("source")

    def sum_preceding_words(window: Window) -> Column:
        return F.sum("words").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("words")

    slices_df = (
        keyed_df.groupBy("origin", "slice")
        .agg(F.sum("words").alias("words"))
        .withColumn(
            "slice_start",
            sum_preceding_words(Window.partitionBy("origin").orderBy("slice")),
        )
        .join(sources_df.withColumn("origin", source_key), "origin")
        .drop("words")
    )
    offset_in_slice = sum_preceding_words(
        Window.partitionBy("origin", "slice").orderBy("identity")
    )
    return keyed_df.join(slices_df, ["origin", "slice"]).withColumn(
        "middle", col("slice_start") + offset_in_slice + shiftright("words", 1)
    )


def _assign_blocks_to_shards(
    sources_df: DataFrame, settings: MixSettings
) -> tuple[DataFrame, int]:
    """Return the shard assignment of each block in each epoch, and the block size in words."""
    source_stats = (
        sources_df.select("source_no", "source_size", "target")
        .toArrow()
        .sort_by("source_no")
    )
    sizes = np.maximum(source_stats["source_size"].to_numpy(), 1)
    targets = np.ceil(source_stats["target"].to_numpy()).astype(np.int64)
    block_words = max(settings.block_words, math.ceil(targets.sum() / MAX_BLOCKS))
    num_shards = math.ceil(targets.sum() / settings.shard_words)
    full_epochs, last_epoch_words = np.divmod(targets, sizes)
    blocks_per_epoch = (sizes + block_words - 1) // block_words
    quotas = (
        full_epochs * blocks_per_epoch
        + (last_epoch_words + block_words - 1) // block_words
    )

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, offsets, counts in split_quotas(
                quotas, num_shards, shard_range, settings.seed
            ):
                source = np.repeat(np.arange(len(counts)), counts)
                draw_index = offsets[source] + positions_in_rows(counts)
                epoch, index_in_epoch = np.divmod(draw_index, blocks_per_epoch[source])
                num_blocks = np.minimum(
                    blocks_per_epoch[source],
                    quotas[source] - epoch * blocks_per_epoch[source],
                )
                block = (
                    (index_in_epoch + 1) * STRIDES[epoch % len(STRIDES)] % num_blocks
                )
                columns = [source, block, epoch, np.full(len(source), shard)]
                yield pa.record_batch(
                    columns, ["drawn_source", "block", "epoch", "shard"]
                )

    schema = "drawn_source long, block long, epoch long, shard long"
    # Materialize the result, or Spark estimates its size from the shard count and broadcasts it.
    return (
        materialize(
            sources_df.sparkSession.range(num_shards).mapInArrow(sample_blocks, schema)
        ),
        block_words,
    )
