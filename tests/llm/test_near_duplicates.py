"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from crosstally.llm import near_duplicates
from crosstally.llm.common import components
from crosstally.llm.minhash import MinHash, prune_pairs
from crosstally.llm.near_duplicates import group_near_duplicates
from crosstally.runtime.workspace import constant_table
from tests.llm.corpus import (
    make_documents,
    collect_sorted_by_id,
    make_edge_case_documents,
    random_text,
    connected_component_roots,
    words_of,
)
from tests.support import rows


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def make_near_duplicate_texts() -> list[str | None]:
    """Return shuffled texts, including a chain of edits and a cluster near the similarity threshold."""
    rng = random.Random(3)
    chain = [random_text(1, 150)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    cluster = [
        apply_random_edits(random_text(2, 100), rng.randint(1, 7), rng)
        for _ in range(90)
    ]
    long_text = random_text(3, 60_000)
    short_texts = [None, "", " ", "One", "one ", "É", "é", "one two", "ONE\ttwo"]
    at_threshold = ["a b c d e f", "a b c d e"]
    texts = [*chain, *cluster, *short_texts, *at_threshold, chain[0]]
    texts += [long_text, apply_random_edits(long_text, 99, rng)]
    return rng.sample(texts, len(texts))


def shingles(text: str | None, width: int) -> set[tuple]:
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


@pytest.mark.parametrize("width, side_rows", [(2, 3), (5, 256)])
def test_groups_match_all_pairs_comparison(spark, monkeypatch, width, side_rows):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE_ROWS", side_rows)
    shingle_sets = [shingles(text, width) for text in make_near_duplicate_texts()]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and right and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    roots = connected_component_roots(len(shingle_sets), edges)

    grouped_df = group_near_duplicates(
        make_documents(spark, make_near_duplicate_texts()), MinHash(width)
    )
    actual = [
        (row["n_shingles"], row["component_id"], row["kept"])
        for row in collect_sorted_by_id(grouped_df)
    ]
    assert actual == [
        (len(shingle_sets[n]), root, root == n) for n, root in enumerate(roots)
    ]


def test_keeps_one_row_per_duplicate_group_and_does_not_group_blank_texts(spark):
    result = collect_sorted_by_id(
        group_near_duplicates(make_edge_case_documents(spark, "kept", "content"))
    )
    assert sorted(row["text"] for row in result[:3] if row["kept"]) == [
        random_text(1, 80),
        random_text(2, 80),
    ]
    remaining = {row["text"]: (row["component_id"], row["kept"]) for row in result[3:]}
    assert remaining == {
        "": (2, True),
        " \n\t": (3, True),
        None: (None, True),
        random_text(2, 80): (1, False),
    }


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("shared, survivors", [(160, 500), (80, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    minhash = MinHash()
    unique_per_set = (200 - shared) // 2
    unions = np.random.default_rng(0).integers(0, 2**64, (500, 200), np.uint64)
    signatures = minhash.signatures(
        [*unions[:, unique_per_set:], *unions[:, :-unique_per_set]]
    )
    pairs = np.arange(1000).reshape(2, -1).T
    assert (signatures[:500] == signatures[500:]).mean() == pytest.approx(
        shared / 200, abs=0.01
    )
    assert len(prune_pairs(signatures, pairs, minhash.fewest_agreements())) == survivors


def test_finds_connected_components_spanning_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 5)
    path = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:]) if 7 not in pair]
    edges += [(leaf, 60) for leaf in range(61, 90)] * 2
    components_df = components.connected_components(
        constant_table(spark, sorted(edges), components.EDGE_SCHEMA)
    )
    roots = enumerate(connected_component_roots(90, edges))
    assert sorted(rows(components_df)) == [
        (key, root) for key, root in roots if key != root
    ]
