"""Test toxicity classifier accuracy on held-out documents. The toxic words are synthetic."""

import random

import pytest

from crosstally.llm import toxicity
from crosstally.llm.toxicity import fit_from_labels, fit_toxicity
from crosstally.runtime.workspace import constant_table
from tests.llm.corpus import (
    make_documents,
    collect_sorted_by_id,
    make_edge_case_documents,
    random_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ["Grax", "zwerp!", "SNIDGE", "vorth,", "dröß", "pfaxy"]


def text(seed: int, toxic: bool) -> str:
    rng = random.Random(seed)
    return " ".join(
        [random_text(seed, rng.randint(5, 300)), *rng.sample(TOXIC_WORDS, 2 * toxic)]
    )


@pytest.mark.parametrize("shard_rows", [200_000, 300])
def test_learns_from_positive_and_unlabelled_data_with_class_prior(
    spark, monkeypatch, shard_rows
):
    monkeypatch.setattr(toxicity, "SHARD_ROWS", shard_rows)
    positive_docs = make_documents(spark, [text(n, True) for n in range(60)])
    unlabelled_docs = make_documents(
        spark, [text(n, n % 10 == 0) for n in range(100, 1100)]
    )
    model = fit_toxicity(positive_docs, unlabelled_docs, prior=0.1)

    long_text = random_text(0, 100_000)
    held_out = {text(n, n % 2 == 0): n % 2 == 0 for n in range(2000, 2100)}
    held_out |= {
        None: False,
        "": False,
        long_text: False,
        f"{long_text} {' '.join(TOXIC_WORDS)}": True,
    }
    scores = [
        row["score"]
        for row in collect_sorted_by_id(model.score(make_documents(spark, held_out)))
    ]
    assert [score >= 0.7 for score in scores] == list(held_out.values())
    assert all(0 <= score <= 1 for score in scores)


def test_scores_equal_prior_for_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents(spark, "score", "toxic")
    labels = [(1, 1), (1, 0), (2, 0), (3, 0), (3, None), (None, 1), (99, 1)]
    actual = collect_sorted_by_id(
        fit_from_labels(docs, constant_table(spark, labels, LABEL_SCHEMA)).score(docs)
    )
    assert [row["score"] for row in actual] == pytest.approx([1 / 3] * 7)


def test_model_trained_on_empty_data_predicts_non_toxic(spark):
    model = fit_from_labels(
        make_documents(spark, []), constant_table(spark, [], LABEL_SCHEMA)
    )
    assert model.score(make_documents(spark, [])).count() == 0
    assert model.score(make_documents(spark, [text(0, True)])).first()["score"] < 0.01
