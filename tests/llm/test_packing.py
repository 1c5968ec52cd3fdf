"""Test best-fit bin packing against an exhaustive search, and that packed texts round-trip."""

from collections import defaultdict
from itertools import accumulate

import hypothesis
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, nullif

from crosstally.llm import packing
from crosstally.llm.packing import (
    BinConstraints,
    pack_best_fit,
    pack_documents,
    with_piece_texts,
)
from crosstally.runtime.workspace import constant_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    collect_sorted_by_id,
    make_edge_case_documents,
    random_text,
    words_of,
)
from tests.support import collect_rows, rows

PIECE_STRATEGY = st.tuples(
    st.integers(0, 10), st.sampled_from(["a", "b", "c", None]), st.integers(0, 9)
)


@hypothesis.settings(deadline=None)
@hypothesis.given(st.lists(PIECE_STRATEGY))
def test_best_fit_assigns_each_piece_to_fullest_eligible_bin(pieces):
    bins, expected = {}, []
    for size, source, cluster in pieces:
        candidates = [(0, len(bins))]
        for bin_id, bin_pieces in bins.items():
            sizes, sources, clusters = zip(*bin_pieces)
            source_set = {source, *sources}
            if sum(sizes) + size <= 10 and cluster not in clusters:
                candidates += [(-sum(sizes), bin_id)] * (
                    len(source_set) <= 2 and source_set != {"a", None}
                )
        neg_offset, bin_id = min(candidates)
        bins.setdefault(bin_id, []).append((size, source, cluster))
        expected.append((bin_id, -neg_offset))
    assert pack_best_fit(pieces, BinConstraints(10, 2, [("a", None)])) == expected


def test_packing_fills_bins_separates_duplicates_and_preserves_text(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 400)
    texts = [random_text(n, n % 90) for n in range(600)]
    texts += [" é\n" + random_text(1, 20_000), random_text(2, 128) + " "]
    docs_df = make_documents(spark, texts).withColumn(
        "source", expr("STRING(doc_id % 5)")
    )
    docs_df = docs_df.withColumn("group", nullif(col("doc_id") % 50, lit(0)))
    constraints = BinConstraints(64, 3)
    packed_df = pack_documents(docs_df, constraints, cluster_col="group")
    repacked_df = pack_documents(
        docs_df.repartition(3), constraints, cluster_col="group"
    )
    assert sorted(rows(packed_df)) == sorted(rows(repacked_df))

    by_bin = defaultdict(list)
    by_document = defaultdict(str)
    for row in sorted(
        collect_rows(with_piece_texts(packed_df, docs_df, constraints)),
        key=lambda row: row["piece"],
    ):
        assert len(words_of(row["text"])) == row["size"]
        by_document[row["doc_id"]] += row["text"]
        by_bin[row["bin_id"]].append(
            (row["bin_offset"], row["size"], row["source"], row["doc_id"])
        )
    assert by_document == dict(enumerate(texts))
    for bin_pieces in by_bin.values():
        offsets, sizes, sources, doc_ids = zip(*sorted(bin_pieces))
        groups = [doc_id % 50 for doc_id in doc_ids if doc_id % 50]
        assert (
            list(offsets) == list(accumulate(sizes[:-1], initial=0))
            and sum(sizes) <= 64
        )
        assert len(set(sources)) <= 3 and len(set(groups)) == len(groups)
    assert sum(len(words_of(text)) for text in texts) > 0.97 * 64 * len(by_bin)


def test_edge_case_rows_are_packed_with_duplicates_in_separate_bins(spark):
    docs_df = make_edge_case_documents(spark, "size", "piece", "digest")
    result = collect_sorted_by_id(with_piece_texts(pack_documents(docs_df), docs_df))
    assert sorted(row["size"] for row in result) == [0, 0, 0, 80, 80, 80, 80]
    assert len({(row["bin_id"], row["text"]) for row in result}) == 7


def test_text_join_spreads_skewed_key_across_partitions(
    spark, settings, nothing_is_small
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    docs_df = constant_table(
        spark, [(None, "a b c", "web")] * 60 + [(1, "d", "web")], DOCUMENT_SCHEMA
    )
    constraints = BinConstraints(capacity=2)
    pieces_df = with_piece_texts(
        pack_documents(docs_df, constraints).repartition(8), docs_df, constraints
    )
    result = collect_sorted_by_id(
        pieces_df.selectExpr("*", "spark_partition_id() AS task")
    )
    assert sorted(row["text"] for row in result) == ["a b "] * 60 + ["c"] * 60 + ["d"]
    assert len({row["task"] for row in result if row["doc_id"] is None}) > 1


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_documents(spark, [])).count() == 0
