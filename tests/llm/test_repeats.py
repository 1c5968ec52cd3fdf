"""Test byte- and word-level deduplication against brute-force sliding-window references."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstally.llm import substrings
from crosstally.llm.common import windows
from crosstally.llm.common.frames import KeyedTable
from crosstally.llm.common.text import byte_rows
from crosstally.llm.substrings import (
    find_matching_runs,
    remove_repeated_passages,
    build_suffix_automaton,
)
from crosstally.llm.suffix_sort import remove_repeated_bytes, sort_suffixes
from tests.llm.corpus import (
    make_documents,
    collect_sorted_by_id,
    make_edge_case_documents,
    random_text,
    words_of,
)


def make_overlapping_texts() -> list[str | None]:
    """Build duplicates, shared passages of varying length, periodic texts and one very long text."""
    passage = random_text(0, 120).split()
    rng = random.Random(1)
    overlapping = [
        f"{random_text(n, rng.randrange(30))} {' '.join(passage[n % 7 : n % 7 + 35 + n])} {random_text(-n, 9)}"
        for n in range(1, 40)
    ]
    long_text = (
        f"{random_text(50, 40_000)}\n{random_text(0, 120)} {random_text(50, 70)}"
    )
    periodic = [
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "dé" * 900,
        "x y " * 300,
        "x\ty\n" * 25,
    ]
    periodic += [
        f"{random_text(n, 3)} {'ha ' * (60 + n)}{random_text(-n, 3)}"
        for n in range(1, 20)
    ]
    return [
        *overlapping,
        None,
        "",
        *periodic,
        random_text(51, 60),
        random_text(51, 60),
        long_text,
        "é" * 100 + "è",
    ]


def window_positions(starts, width: int) -> set[int]:
    return {pos for start in starts for pos in range(start, start + width)}


def span_positions(spans: list[dict]) -> set[int]:
    assert all(prev["end"] < curr["start"] for prev, curr in zip(spans, spans[1:]))
    return {pos for span in spans for pos in range(span["start"], span["end"])}


@pytest.mark.parametrize(
    "width, bucket_tokens", [(200, 200_000), (200, 600), (13, 200)]
)
def test_byte_dedup_removes_exactly_the_repeated_windows(
    spark, monkeypatch, width, bucket_tokens
):
    monkeypatch.setattr(windows, "BUCKET_TOKENS", bucket_tokens)
    texts = [(text or "").encode() for text in make_overlapping_texts()]
    windows_by_doc = [
        [text[i : i + width] for i in range(len(text) - width + 1)] for text in texts
    ]
    counts = Counter(window for doc_windows in windows_by_doc for window in doc_windows)

    actual = collect_sorted_by_id(
        remove_repeated_bytes(make_documents(spark, make_overlapping_texts()), width)
    )
    for text, doc_windows, row in zip(texts, windows_by_doc, actual, strict=True):
        removed = window_positions(
            (i for i, window in enumerate(doc_windows) if counts[window] > 1), width
        )
        assert (row["n_bytes"], span_positions(row["removed"])) == (len(text), removed)
        assert row["kept_bytes"] == bytes(
            byte for i, byte in enumerate(text) if i not in removed
        )


@pytest.mark.parametrize(
    "width, broadcast_words, bucket_tokens",
    [(50, 1 << 18, 200_000), (50, 0, 150), (2, 0, 200_000)],
)
def test_passage_dedup_removes_exactly_the_windows_seen_in_earlier_documents(
    spark, monkeypatch, width, broadcast_words, bucket_tokens
):
    monkeypatch.setattr(substrings, "BROADCAST_WORDS", broadcast_words)
    monkeypatch.setattr(substrings, "BROADCAST_SHARD_WORDS", 2000)
    monkeypatch.setattr(windows, "BUCKET_TOKENS", bucket_tokens)
    actual = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, make_overlapping_texts()), width)
    )

    seen = set()
    for words, row in zip(map(words_of, make_overlapping_texts()), actual, strict=True):
        doc_windows = [
            tuple(words[i : i + width]) for i in range(len(words) - width + 1)
        ]
        removed = window_positions(
            (i for i, window in enumerate(doc_windows) if window in seen), width
        )
        seen.update(doc_windows)
        assert (row["n_words"], span_positions(row["removed"])) == (len(words), removed)
        assert words_of(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed
        ]


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark, monkeypatch):
    monkeypatch.setattr(windows, "BUCKET_TOKENS", 5000)
    texts = [
        f"{random_text(n, 40)} {random_text(0, 60)} {random_text(1000 + n, 40)}"
        for n in range(1, 300)
    ]
    keyed_df = KeyedTable(make_documents(spark, texts), id="doc_id", text="text").rows
    segments = windows.find_candidate_segments(
        keyed_df, windows.WindowConfig(byte_rows, 200, True)
    )
    distinct_segments = segments.selectExpr(
        "bucket", "fingerprint", "windows + 199 AS tokens"
    ).distinct()
    assert (
        max(
            size
            for _, size in distinct_segments.groupBy("bucket").sum("tokens").collect()
        )
        <= 5000
    )


def test_byte_dedup_empties_all_duplicate_rows(spark):
    actual = collect_sorted_by_id(
        remove_repeated_bytes(make_edge_case_documents(spark, "removed", "kept"))
    )
    assert sorted(row["n_bytes"] for row in actual) == [0, 0, 3, 399, 399, 399, 399]
    assert sorted(row["text"] for row in actual) == [""] * 6 + [" \n\t"]


def test_passage_dedup_keeps_one_copy_and_orders_null_ids_last(spark):
    actual = collect_sorted_by_id(
        remove_repeated_passages(make_edge_case_documents(spark, "removed", "spans"))
    )
    assert sorted(row["text"] for row in actual[:3]) == sorted(
        ["", random_text(1, 80), random_text(2, 80)]
    )
    assert [row["text"] for row in actual[3:]] == ["", " \n\t", "", ""]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents(spark, [])).count() == 0


@settings(deadline=None)
@given(st.text("ab", min_size=20, max_size=80), st.integers(1, 20))
def test_radix_sort_orders_and_groups_suffixes(text, depth):
    starts = np.arange(len(text) - depth + 1)
    order, is_group_start = sort_suffixes(
        byte_rows([text.encode()]).values, starts, 0 * starts, depth
    )
    prefixes = [text[i : i + depth] for i in order]
    assert prefixes == sorted(text[i : i + depth] for i in starts)
    assert is_group_start.tolist() == [
        curr != prev for curr, prev in zip(prefixes, [None, *prefixes])
    ]


TOKENS_STRATEGY = st.lists(st.integers(0, 2), max_size=25)


@settings(deadline=None)
@given(st.lists(TOKENS_STRATEGY, max_size=4), TOKENS_STRATEGY, st.integers(1, 5))
def test_suffix_automaton_finds_first_passage_containing_each_window(
    passages, tokens, width
):
    first_passage_ids = {
        tuple(passage[i : i + width]): passage_id
        for passage_id, passage in reversed(list(enumerate(passages)))
        for i in range(len(passage) - width + 1)
    }
    runs = find_matching_runs(
        build_suffix_automaton(enumerate(passages)), tokens, width
    )
    actual = {
        i: passage_id
        for offset, length, passage_id in runs
        for i in range(offset, offset + length)
    }
    token_windows = {i: tuple(tokens[i : i + width]) for i in range(len(tokens))}
    assert actual == {
        i: first_passage_ids[window]
        for i, window in token_windows.items()
        if window in first_passage_ids
    }
