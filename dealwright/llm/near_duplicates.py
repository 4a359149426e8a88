"""Near-duplicate document detection using LSH banding of SetSketch registers.

1. Exact duplicates are linked to the copy with the smallest id and excluded from later steps.
2. A document's centrality is its number of band collisions with other documents. The most central
   document in an LSH bucket is the bucket's *hub*. The documents in a hub's buckets form its
   neighbourhood, so every candidate pair shares at least one neighbourhood.
3. Each document is compared with its most central hub, its *anchor*. This links a cluster of
   near-duplicates of one text, however large, with one comparison per member.
4. The remaining candidate pairs are compared within tasks, in tiles of bounded size. A tile emits
   only edges that merge two of its components, never all matching pairs.

Pairs are first filtered by the similarity estimated from their sketches, then verified against the
full shingle sets. The duplicate groups are the connected components of the resulting graph.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from dealwright.llm.batches import make_batch_udf, utf8_bytes
from dealwright.llm.expressions import text_or_empty, with_struct_fields
from dealwright.llm.setsketch import (
    BAND_REGISTERS,
    BANDS,
    REGISTER_TYPE,
    NUM_REGISTERS,
    JointEstimate,
    Shingles,
)
from dealwright.operators.components import connected_components
from dealwright.operators.salted import salted_join, with_group_aggregate
from dealwright.session import broadcast_if_small, materialize, union_all

# Per-document overhead added to the text size when sizing blocks. Bounds the row count of a tile.
MEMBER_BYTES = 1024


@dataclass(frozen=True)
class SimilaritySettings:
    """Match documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    The LSH bands are tuned for thresholds of 80 percent and above. Each task compares two blocks
    of about ``block_bytes`` each; the block size does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    block_bytes: int = 2 * 2**20

    def sketch(self, texts: pa.Array) -> list:
        shingles = Shingles(texts, self.shingle_words)
        return [shingles.sizes, [row.tobytes() for row in shingles.registers()]]

    def confirmed(
        self, shingles: Shingles, text: int, candidates: np.ndarray
    ) -> np.ndarray:
        intersection = shingles.shared_with(text, candidates)
        union = shingles.sizes[text] + shingles.sizes[candidates] - intersection
        return 100 * intersection >= self.percent * union


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id``.

    ``component_id`` is the smallest id in the group, and ``kept`` is true for that document.

    The full text is split into words on ASCII whitespace, with A to Z lowercased. A text with too
    few words forms a single shingle. Null, empty or blank text has no shingles and never matches.
    The similarity threshold is inclusive. Rows with the same id are treated as one document, which
    matches on any of their texts and reports their largest shingle count. Rows with a null id and
    extra columns are ignored. Empty input returns an empty result.
    """
    texts = (
        docs.filter(col("doc_id").isNotNull())
        .select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .withColumn("digest", unhex(sha2("text", 256)))
    )
    sketch_udf = make_batch_udf(rule.sketch, "n_shingles long, registers binary")
    sketches = materialize(with_struct_fields(texts, sketch_udf("text")).drop("text"))

    non_empty = sketches.filter("n_shingles > 0")
    min_doc_id = F.min("doc_id").alias("root")
    exact_duplicates = with_group_aggregate(
        non_empty.select("doc_id", "digest"), "digest", "doc_id", min_doc_id
    )
    exact_duplicates = materialize(exact_duplicates.filter("doc_id > root"))
    deduplicated = non_empty.join(
        broadcast_if_small(exact_duplicates), ["doc_id", "digest"], "left_anti"
    )

    candidates = materialize(_find_candidates(deduplicated, texts))
    anchor_results = materialize(_compare_with_anchors(candidates, rule))
    edges = [
        exact_duplicates.selectExpr("doc_id AS node", "root"),
        anchor_results.selectExpr("doc_id AS node", "root"),
        _find_edges_in_tiles(candidates, _tiles(anchor_results, rule), rule),
    ]
    roots = connected_components(union_all(edges)).withColumnRenamed("node", "doc_id")
    return (
        sketches.groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"))
        .join(roots, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            coalesce("root", "doc_id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    If several rows share that id, the one whose text sorts last is kept. Rows with a null id are
    always kept. Rows are returned unchanged.
    """
    kept_ids = find_near_duplicate_groups(docs, rule).filter("kept").select("doc_id")
    text_desc_window = Window.partitionBy("doc_id").orderBy(desc("row.text"))
    return (
        docs.select("doc_id", struct("*").alias("row"))
        .join(kept_ids, "doc_id", "left_semi")
        .withColumn("rank", row_number().over(text_desc_window))
        .filter("rank = 1")
        .select("row.*")
        .union(docs.filter(col("doc_id").isNull()))
    )


def _find_candidates(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return documents that share an LSH bucket, with sketch, text, ``hubs`` and ``anchor``."""
    hubs = materialize(_find_bucket_hubs(sketches))
    join_keys = ["doc_id", "digest"]
    candidate_sketches = sketches.join(
        broadcast_if_small(hubs), "doc_id"
    ).dropDuplicates(join_keys)
    candidate_texts = texts.join(
        broadcast_if_small(hubs), "doc_id", "left_semi"
    ).dropDuplicates(join_keys)
    return (
        candidate_sketches.join(candidate_texts, join_keys)
        .drop("digest")
        .withColumn("anchor", col("hubs")[0])
    )


def _find_bucket_hubs(sketches: DataFrame) -> DataFrame:
    """Return the ``hubs`` of each document's shared buckets, by descending centrality."""
    band_bytes = BAND_REGISTERS * REGISTER_TYPE.itemsize
    starts = range(1, BANDS * band_bytes, band_bytes)
    band_hashes = (
        xxhash64(lit(start), substring("registers", start, band_bytes))
        for start in starts
    )
    buckets = sketches.select("doc_id", explode(array(*band_hashes)).alias("bucket"))
    shared_buckets = materialize(
        with_group_aggregate(
            buckets, "bucket", "doc_id", (count("*") - 1).alias("others")
        )
        .filter("others > 0")
        .groupBy("doc_id")
        .agg(F.sum("others").alias("centrality"), collect_set("bucket").alias("bucket"))
    ).withColumn("bucket", explode("bucket"))
    hub = F.min(struct(-col("centrality"), "doc_id")).alias("hub")
    return (
        with_group_aggregate(shared_buckets, "bucket", "doc_id", hub)
        .groupBy("doc_id")
        .agg(sort_array(collect_set("hub"))["doc_id"].alias("hubs"))
    )


def _compare_with_anchors(candidates: DataFrame, rule: SimilaritySettings) -> DataFrame:
    """Set each candidate's ``root`` to its anchor if they match, otherwise to its own id."""

    def compare_batch(
        texts: pa.Array,
        anchor_texts: pa.Array,
        sketches: pa.Array,
        anchor_sketches: pa.Array,
    ) -> list:
        (registers, sizes), (anchor_registers, anchor_sizes) = map(
            _unpack_sketches, (sketches, anchor_sketches)
        )
        estimate = JointEstimate(registers, anchor_registers, sizes, anchor_sizes)
        is_match = estimate.may_reach(rule.percent / 100)
        rows = np.flatnonzero(is_match)
        pair_texts = pa.concat_arrays([texts.take(rows), anchor_texts.take(rows)])
        shingles = Shingles(pair_texts, rule.shingle_words)
        for text_idx, row in enumerate(rows):
            (is_match[row],) = rule.confirmed(
                shingles, text_idx, np.array([len(rows) + text_idx])
            )
        return [is_match]

    candidates = candidates.withColumn("weight", octet_length("text") + MEMBER_BYTES)
    sketch = struct("registers", "n_shingles")
    anchors = candidates.filter(array_contains("hubs", col("doc_id"))).select(
        col("doc_id").alias("anchor"),
        col("text").alias("anchor_text"),
        sketch.alias("anchor_sketch"),
    )
    pairs = salted_join(
        candidates.filter("anchor != doc_id"), anchors, "anchor", "doc_id"
    )
    compare_udf = make_batch_udf(compare_batch, "linked boolean")
    compared = with_struct_fields(
        pairs, compare_udf("text", "anchor_text", sketch, "anchor_sketch")
    )
    columns = ("doc_id", "hubs", "anchor", "weight")
    assigned_roots = compared.selectExpr(*columns, "if(linked, anchor, doc_id) AS root")
    return assigned_roots.union(
        candidates.filter("anchor = doc_id").select(*columns, "doc_id")
    )


def _tiles(anchor_results: DataFrame, rule: SimilaritySettings) -> DataFrame:
    """Assign each document to its tiles (``hub``, ``low``, ``high``) and its ``block`` in each.

    Within a neighbourhood, pairs with the same ``circle`` can be skipped: either both are linked
    to the hub, or the neighbourhood of their common anchor covers the pair. The largest ``circle``
    group gets dedicated blocks, which are paired with the other blocks but not with each other.
    """
    memberships = anchor_results.withColumn("hub", explode("hubs")).selectExpr(
        "hub", "doc_id", "root", "weight", "if(hub = anchor, root, anchor) AS circle"
    )
    block_bytes = lit(rule.block_bytes)
    num_dedicated_blocks = floor(F.max("weight") / block_bytes)
    remaining_bytes = F.sum("weight") - when(
        num_dedicated_blocks > 0, F.max("weight")
    ).otherwise(0)
    block_layouts = (
        memberships.groupBy("hub", "circle")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("hub")
        .agg(
            count("*").alias("circles"),
            F.max(struct("weight", "circle"))["circle"].alias("largest"),
            num_dedicated_blocks.alias("settled"),
            ceil(remaining_bytes / block_bytes).alias("open"),
        )
        .filter("circles > 1")
    )
    doc_hash = xxhash64("doc_id")
    is_dedicated = (col("settled") > 0) & (col("circle") == col("largest"))
    dedicated_block = col("open") + pmod(doc_hash, "settled")
    block = when(is_dedicated, dedicated_block).otherwise(pmod(doc_hash, "open"))
    num_paired_blocks = col("open") + when(is_dedicated, 0).otherwise(col("settled"))
    return (
        salted_join(memberships, block_layouts, "hub", "doc_id")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_paired_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("hub", "low", "high", "doc_id", "root", "circle", "block")
    )


def _find_edges_in_tiles(
    candidates: DataFrame, tiles: DataFrame, rule: SimilaritySettings
) -> DataFrame:
    docs = candidates.select(
        "doc_id", "text", struct("registers", "n_shingles").alias("sketch")
    )
    return (
        tiles.join(docs, "doc_id")
        .groupBy("hub", "low", "high")
        .applyInArrow(
            lambda tile: _find_spanning_edges(tile, rule), "node long, root long"
        )
    )


def _find_spanning_edges(tile: pa.Table, rule: SimilaritySettings) -> pa.Table:
    """Return only the edges needed to merge components that match across a tile's two blocks."""
    tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
    ids, roots = tile["doc_id"].to_numpy(), tile["root"].to_numpy().copy()
    pair_mask = _candidate_pair_mask(tile, rule)
    active_rows = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
    edges = []
    if len(active_rows):
        shingles = Shingles(
            tile["text"].take(active_rows).combine_chunks(), rule.shingle_words
        )
        ids, roots, pair_mask = (
            ids[active_rows],
            roots[active_rows],
            pair_mask[active_rows][:, active_rows],
        )
        for row in np.flatnonzero(pair_mask.any(axis=1)):
            candidates = np.flatnonzero(pair_mask[row] & (roots != roots[row]))
            matches = candidates[rule.confirmed(shingles, row, candidates)]
            matched_roots, first_indices = np.unique(roots[matches], return_index=True)
            edges += [(ids[row], match_id) for match_id in ids[matches[first_indices]]]
            roots[np.isin(roots, matched_roots)] = roots[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"])


def _candidate_pair_mask(
    tile: pa.Table, rule: SimilaritySettings, pairs_per_batch: int = 2**15
) -> np.ndarray:
    """Return an upper-triangular mask of unresolved pairs that pass the sketch filter."""
    registers, sizes = _unpack_sketches(tile["sketch"].combine_chunks())
    blocks = tile["block"].to_numpy()
    group_ids = tile["circle"].to_numpy()
    in_low, in_high = (blocks == tile[side][0].as_py() for side in ("low", "high"))
    pair_mask = np.triu(in_low[:, None] & in_high & (group_ids[:, None] != group_ids))
    rows_per_batch = max(pairs_per_batch // len(tile), 1)
    for start in range(0, len(tile), rows_per_batch):
        left, right = np.nonzero(pair_mask[start : start + rows_per_batch])
        left += start
        estimate = JointEstimate(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        pair_mask[left, right] = estimate.may_reach(rule.percent / 100)
    return pair_mask


def _unpack_sketches(sketches: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    packed, _ = utf8_bytes(sketches.field("registers"))
    registers = packed.view(REGISTER_TYPE).reshape(-1, NUM_REGISTERS)
    return registers, sketches.field("n_shingles").to_numpy()
