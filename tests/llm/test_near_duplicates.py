import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dealwright.llm import near_duplicates
from dealwright.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from dealwright.llm.setsketch import JointEstimate, Shingles, merge
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, table


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_groups(texts, settings):
    sets = [shingle_set(text, settings.shingle_words) for text in texts]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= settings.percent * len(
            sets[a] | sets[b]
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (i, len(sets[i]), group_id, i == group_id)
        for i, group_id in enumerate(group_ids)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def make_numbered_text(start, stop):
    return " ".join(map(str, range(start, stop)))


@pytest.mark.parametrize("width", [1, 3, 9])
def test_shingle_intersection_sizes_are_exact(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "A b É",
        "a B é",
        prose(1, 3000),
        prose(1, 2000),
    ]
    shingles = Shingles(pa.array(texts), width)
    sets = [shingle_set(t, width) for t in texts]
    for i, current in enumerate(sets):
        intersection_sizes = shingles.shared_with(i, np.arange(len(sets)))
        assert intersection_sizes.tolist() == [len(current & other) for other in sets]


def test_sketches_are_mergeable_and_batch_independent():
    texts = [
        make_numbered_text(0, 600),
        make_numbered_text(400, 1000),
        make_numbered_text(0, 1000),
        "",
    ]
    first, second, _, empty = Shingles(pa.array(texts), 1).registers()
    (union,) = Shingles(pa.array(texts)[2:3], 1).registers()
    assert np.array_equal(merge(merge(first, second), empty), union)


@pytest.mark.parametrize(("shared", "passing"), [(800, 1.0), (400, 0.0)])
def test_joint_estimate_approximates_jaccard_similarity(shared, passing):
    offset = (1000 - shared) // 4
    starts = range(0, 10**5, 1000)
    pairs = [
        (
            make_numbered_text(n, n + offset + shared),
            make_numbered_text(n + offset, n + 1000),
        )
        for n in starts
    ]
    first, second = (Shingles(pa.array(side), 1) for side in zip(*pairs))
    estimate = JointEstimate(
        first.registers(), second.registers(), first.sizes, second.sizes
    )
    assert estimate.likeliest().mean() == pytest.approx(shared / 1000, abs=0.015)
    assert estimate.likeliest().std() < 0.045
    assert estimate.may_reach(0.8).mean() == passing


@pytest.mark.parametrize(
    "rule", [SimilaritySettings(), SimilaritySettings(3, 85, block_bytes=20_000)]
)
def test_groups_match_brute_force(unshrunk, rule):
    rng = random.Random(12)
    edit_chain = [prose(1, 120)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    loose_cluster = [
        apply_random_edits(prose(2, 120), rng.randint(1, 5), rng) for _ in range(80)
    ]
    tight_cluster = [
        apply_random_edits(prose(3, 120), rng.choice((0, 1, 1, 1, 3)), rng)
        for _ in range(80)
    ]
    shared_prefix = [f"{prose(4, 100)} {prose(seed, 25)}" for seed in range(10, 40)]
    boundary_cases = [
        make_numbered_text(0, 22),
        make_numbered_text(0, 19),
        make_numbered_text(50, 74),
        make_numbered_text(50, 70),
    ]
    texts = [
        *edit_chain,
        *loose_cluster,
        *tight_cluster,
        *shared_prefix,
        *boundary_cases,
        *EDGE_CASE_TEXTS * 2,
        "TWO words",
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(documents(unshrunk, texts), rule)
    assert collect_sorted_rows(groups_df) == brute_force_groups(texts, rule)


def test_large_group_avoids_pairwise_comparison_despite_leading_outlier(
    spark, monkeypatch
):
    tile_dfs = []
    original_tiles = near_duplicates._tiles

    def tiles_spy(*args):
        tile_dfs.append(original_tiles(*args))
        return tile_dfs[0]

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    text = prose(5)
    texts = [
        apply_random_edits(text, 8, random.Random(1)),
        *(f"{text} {n % 2000}" for n in range(3000)),
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), SimilaritySettings(block_bytes=100_000)
    )
    assert collect_sorted_rows(groups_df.groupBy("component_id").count()) == [
        (0, 1),
        (1, 3000),
    ]
    assert tile_dfs[0].count() < 2 * len(texts)


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    long_text = prose(6, 100_000)
    expected = [(1, long_text), (3, "twice"), (4, None), (5, None), (None, long_text)]
    rows = [
        (*row, "own") for row in [*expected, (2, f"{long_text} more"), (3, "twice")]
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "doc_id long, text string, kept string")
    )
    assert collect_sorted_rows(deduplicated_df) == [(*row, "own") for row in expected]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
