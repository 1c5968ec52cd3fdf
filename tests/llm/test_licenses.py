"""Test the license scanner's filtered join against a brute-force block/template comparison."""

import random

import pytest

from crosstally.llm.licenses import scan_licenses
from tests.llm.corpus import (
    make_documents,
    collect_sorted_by_id,
    make_edge_case_documents,
    random_text,
)


@pytest.mark.parametrize("containment", [0.6, 0.9])
def test_filtered_join_matches_brute_force(spark, containment):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(16)]
    templates = {f"t{n}": set(rng.sample(words, rng.randint(3, 12))) for n in range(12)}
    doc_blocks = [
        [
            rng.choices([*words, "other"], range(1, 18), k=rng.randrange(40))
            for _ in range(3)
        ]
        for _ in range(80)
    ]
    docs_df = make_documents(
        spark, [".\n".join(map(" ".join, blocks)) for blocks in doc_blocks]
    )
    template_texts = [
        (label, " ".join(template)) for label, template in templates.items()
    ]
    result = collect_sorted_by_id(
        scan_licenses(docs_df, template_texts, (), containment)
    )

    for blocks, row in zip(doc_blocks, result, strict=True):
        candidates = [
            (block_index, label, len(template & set(block)) / len(template))
            for block_index, block in enumerate(blocks)
            for label, template in templates.items()
        ]
        matches = [(m["block"], m["label"], m["containment"]) for m in row["matches"]]
        assert matches == sorted(
            candidate for candidate in candidates if candidate[2] >= containment
        )
    assert sum(len(row["matches"]) for row in result) > 100


def test_notices_are_labelled_without_python_udfs(spark):
    notices = {
        "Released UNDER the MIT\nLicense; under the mit license": (["mit"], [1, 5]),
        "Licensed under CC BY-NC 4.0.": (["cc-by-nc"], [2]),
        "CC BY-NC.\nLicensed under CC BY 4.0.": (["cc-by", "cc-by-nc"], [0]),
        "See version 3 of the GNU Lesser\nGeneral Public License": (["lgpl-3"], []),
        "thunder the mit license, under the mit licenseé": ([], []),
        "All of it.\nRights reserved.": ([], []),
        random_text(0, 100_000)
        + " Apache License, Version 2": (["apache-2"], [100_000]),
    }
    scanned_df = scan_licenses(make_documents(spark, notices))
    result = collect_sorted_by_id(scanned_df)
    actual = [
        (row["labels"], [position["word"] for position in row["places"]])
        for row in result
    ]
    assert actual == list(notices.values())
    assert [row["score"] for row in result] == [1, 1, 1, 1, 0, 0, 1]
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas", "NestedLoop"))


def test_edge_case_rows_are_preserved(spark):
    result = collect_sorted_by_id(
        scan_licenses(make_edge_case_documents(spark, "labels", "block"))
    )
    assert sorted(row["n_words"] for row in result) == [0, 0, 0, 80, 80, 80, 80]
    assert all(row["labels"] == row["places"] == row["matches"] == [] for row in result)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).count() == 0
