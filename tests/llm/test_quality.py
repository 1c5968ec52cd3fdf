"""Test rule statistics against a Python reference and the isolation forest on held-out labels."""

import random
from collections import Counter

import numpy as np

from crosstally.llm.isolation_forest import fit_isolation_forest
from crosstally.llm.quality import fit_quality_filter
from crosstally.runtime.workspace import constant_table
from crosstally.sources.tables import read_table
from tests.llm.corpus import (
    make_documents,
    collect_sorted_by_id,
    make_edge_case_documents,
    random_text,
    words_of,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id long, quality int"


def reference_statistics(text: str) -> dict:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_statistics_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "é𝄞",
        "#",
        " ",
        "\0",
        " ",
        " ",
        "\n",
        "\r\n",
        "\v",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    texts += ["a b", "a b", "a b", "a a a a", random_text(0, 100_000, 40)]
    docs = make_documents(spark, texts)
    actual = collect_sorted_by_id(
        fit_quality_filter(docs, constant_table(spark, [], LABEL_SCHEMA)).judge(docs)
    )
    for text, row in zip(texts, actual, strict=True):
        assert reference_statistics(text).items() <= row.items()
        assert not (row["kept"] and row["base_failed"])


def test_calibrated_forest_predicts_held_out_labels(spark, medium_data):
    docs, labels = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    predictions = (
        fit_quality_filter(docs, labels.filter("doc_id % 2 = 0"))
        .judge(docs)
        .filter("NOT base_failed")
    )
    outcomes = Counter(
        rows(
            predictions.join(labels.filter("doc_id % 2 = 1"), "doc_id")[
                "quality", "kept"
            ]
        )
    )
    assert (
        outcomes[1, True] > 50 * outcomes[1, False]
        and outcomes[0, False] > 5 * outcomes[0, True]
    )


def test_filter_handles_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents(spark, "kept", "features", "n_words")
    labels = constant_table(
        spark, [(1, 1), (1, 0), (None, 1), (2, None), (99, 1)], LABEL_SCHEMA
    )
    actual = collect_sorted_by_id(fit_quality_filter(docs, labels).judge(docs))
    predictions = sorted((row["n_words"], row["kept"]) for row in actual)
    assert predictions == [(0, False)] * 3 + [(80, True)] * 4


def test_empty_training_data_produces_rule_only_filter(spark):
    empty_df = make_documents(spark, [])
    quality_filter = fit_quality_filter(
        empty_df, constant_table(spark, [], LABEL_SCHEMA)
    )
    assert quality_filter.judge(empty_df).count() == 0
    assert quality_filter.judge(make_documents(spark, [random_text(0, 50)])).first()[
        "kept"
    ]


def test_outlier_has_highest_anomaly_score():
    points = np.vstack([np.random.default_rng(0).normal(size=(255, 3)), [[9, 9, 9]]])
    scores = fit_isolation_forest(points, 100, 256, 0).anomaly(points)
    assert scores[-1] > 0.8 and scores[:-1].max() < 0.7 and np.median(scores) < 0.5
