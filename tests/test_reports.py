"""Test queries against expected values computed by hand or in plain Python."""

import json
import math
from collections import Counter
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from crosstally.catalog import QUERIES
from crosstally.operators.anonymity import require_anonymity
from crosstally.questionnaire import CODES, CSV_HEADERS, RAW_COLUMNS, SYMPTOMS
from tests.support import (
    assert_rows,
    make_coded_response,
    make_response,
    make_message,
    collect_rows,
    rows,
    write_data_dir,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_data_dir(tmp_path, **tables)
    )


def test_detect_time_formats_uses_first_matching_format(run, caplog):
    unparseable = [
        "30/2/2023 1:29",
        "2023-08-07T24:00",
        "2023-08-07 01:29:60",
        "2023-8-7",
        "8/7/0000",
    ]
    timestamps = [
        "13/1/2023 1:29",
        "7.8.2023 1:29",
        "2023-08-07T01:29:05",
        "2023-12-07 01:29",
    ]
    timestamps += ["8/7/2023", "2023-03-01", "NA", "", " 8/7/2023", *unparseable]
    result_df = run(
        "detect_time_formats",
        responses=[make_response(submitted=ts) for ts in timestamps * 2],
    )
    assert_rows(
        result_df,
        [
            ("month first", 0, None, None, 0),
            (
                "day first",
                1,
                datetime(2023, 1, 13, 1, 29),
                datetime(2023, 1, 13, 1, 29),
                0,
            ),
            ("dotted", 1, datetime(2023, 8, 7, 1, 29), datetime(2023, 8, 7, 1, 29), 1),
            ("iso", 2, datetime(2023, 8, 7, 1, 29, 5), datetime(2023, 12, 7, 1, 29), 1),
            ("date only", 2, datetime(2023, 3, 1), datetime(2023, 8, 7), 2),
            ("unknown", 6, None, None, 0),
            ("missing", 1, None, None, 0),
        ],
    )
    assert "formats found are: date only, day first, dotted, iso" in caplog.text


def test_answer_rules_match_brute_force_itemset_counts(run):
    rng = np.random.default_rng(0)
    questions = [name for name in CODES if name != "treatment"]
    responses = [
        make_coded_response(
            **{q: int(rng.choice([*codes, 9, 9, 9])) for q, codes in CODES.items()}
        )
        for _ in range(700)
    ]
    labelled_rows = [row for row in responses if row["treatment"] != 9]
    itemset_counts = Counter()
    treated_counts = Counter()
    for row in labelled_rows:
        answers = [f"{name}={row[name]}" for name in questions if row[name] != 9]
        itemsets = [
            s
            for size in range(1, len(answers) + 1)
            for s in combinations(answers, size)
        ]
        itemset_counts.update(itemsets)
        treated_counts.update(itemsets * row["treatment"])
    base_rate = np.mean([row["treatment"] for row in labelled_rows])
    expected = [
        (
            ",".join(itemset),
            len(itemset),
            count,
            treated_counts[itemset],
            confidence,
            confidence / base_rate,
        )
        for itemset, count in itemset_counts.items()
        for confidence in [treated_counts[itemset] / count]
        if 100 * count >= len(labelled_rows)
    ]
    assert_rows(run("treatment_answer_rules", coded_responses=responses), expected)


def test_chart_annotations_round_half_to_even(run):
    responses = [
        make_response(submitted=f"8/7/2023 1:{minute:02}") for minute in range(16)
    ]
    responses[0] |= {"gender": "Male", "treatment": "Yes", "growing_stress": "Yes"}
    actual = collect_rows(run("annotate_study_charts", responses=responses))
    labels = {(row["group_label"], row["metric"]): row["label"] for row in actual}
    assert len(actual) == 1 + 5 + 4 * 2 + 4 * 5 + 2 + 3
    assert labels[None, "p_value"] == "p-value: 0.0619"
    assert labels["1-14 days", "growing_stress_mean"] == "1.12"
    assert (labels["Summer", "yes_pct"], labels["Baker", "female_pct"]) == (
        "6.2%",
        "93.8%",
    )
    assert (labels["Summer", "days_1_14_pct"], labels["Summer", "go_out_pct"]) == (
        "100.00",
        "0.00",
    )
    assert labels["Winter", "yes_pct"] is labels["No", "maybe_pct"] is None


def test_pool_waves_reconciles_row_counts_and_is_idempotent(spark, tmp_path, caplog):
    export_rows = [make_response(), make_response(country="Alnd", self_employed="NA")]
    csv_lines = [
        ",".join(row[name] for name in RAW_COLUMNS)
        for row in [CSV_HEADERS, *export_rows]
    ]
    csv_lines += ["", '"made-up broken line']
    invalid_fields = {"submitted": "soon", "self_employed": "Y"}
    feed = [
        make_message(1, 7),
        make_message(2, 7, 2, **invalid_fields),
        make_message(3, 8),
        make_message(3, 8),
    ]
    feed += [
        make_message(4, 8, 2, withdrawn=True),
        make_message(5, 9, **invalid_fields | {"self_employed": ""}),
    ]
    fixes = [("country", "Alnd", "Aland"), ("self_employed", "Y", "Yes")]
    data_dir = write_data_dir(
        tmp_path / "data",
        coded_responses=[make_coded_response(country="Alnd", self_employed=9)] * 2,
        responses=[make_response()] * 3,
        export_lines=[
            {"file_id": 1, "line_no": n, "line_text": line}
            for n, line in enumerate(csv_lines, 1)
        ],
        response_feed=feed,
        spelling_fixes=[
            dict(zip(["column_name", "old_text", "new_text"], fix)) for fix in fixes
        ],
    )
    for _ in range(2):
        pooled_df = QUERIES["pool_waves"](spark, data_dir, str(tmp_path))
    assert_rows(
        pooled_df.select("wave", "response_id", "country", "self_employed", "season"),
        [
            ("earlier", None, "Aland", None, "Summer"),
            ("current", None, "Aland", 0, "Summer"),
        ]
        * 2
        + [("live", 7, "Aland", 1, "Winter"), ("live", 9, "Aland", 1, "Winter")],
    )
    report = json.loads((tmp_path / "report.json").read_text())
    assert {
        name: list(source.values()) for name, source in report["sources"].items()
    } == {
        "coded_responses": [2, 2, {}],
        "responses": [3, 1, {"repeated": 2}],
        "export_lines": [
            5,
            1,
            {"broken quoting": 1, "empty line": 1, "header": 1, "repeated": 1},
        ],
        "response_feed": [6, 2, {"redelivered": 1, "superseded": 2, "withdrawn": 1}],
    }
    assert report["repeated_rows"] == {
        "before_deduplication": 3,
        "after_deduplication": 0,
    }
    assert (
        len(report["preview"]) == 5
        and "live wave has 2 rows but no readable" in caplog.text
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1


def test_require_anonymity_rejects_groups_smaller_than_k(spark):
    with pytest.raises(ValueError, match="1 profiles occur fewer than 5 times"):
        require_anonymity(spark.range(9).selectExpr("id div 5 AS job"), ["job"], 5)


def test_quantiles_preserve_precision_for_extreme_timestamps(run):
    timestamp = datetime(9999, 12, 31, 23, 59, 58, 999999)
    result_df = run(
        "approx_submission_quantiles",
        coded_responses=[make_coded_response(submitted=timestamp)],
    )
    assert rows(result_df) == [("Aland", 1, *[timestamp] * 5)]


def test_scale_reliability_covers_all_symptoms_and_scores_going_out_lowest(run):
    lowest = {name: CODES[name][0] for name in SYMPTOMS} | {"days_indoors": 5}
    second_lowest = {name: CODES[name][1] for name in SYMPTOMS} | {"days_indoors": 1}
    result_df = run(
        "scale_reliability",
        coded_responses=[
            make_coded_response(**lowest),
            make_coded_response(**second_lowest),
        ],
    )
    assert_rows(result_df, [(name, 2, 1.0, 1.0, 1.0) for name in SYMPTOMS])


def test_spelling_suggestions_ignore_leading_and_trailing_whitespace(run):
    result_df = run(
        "suggest_spelling_fixes",
        responses=[
            make_response(treatment=text)
            for text in ("No\u00a0", "\u2003no\t", "Ni", "No")
        ],
        codebook=[
            {"question": "treatment", "answer": answer} for answer in ("No", "Yes")
        ],
        countries=[{"country": "Alana"}, {"country": "Oland"}],
    )
    assert_rows(
        result_df,
        [("treatment", "No\u00a0", "No", 1), ("treatment", "\u2003no\t", "No", 1)],
    )


def test_funnel_distinguishes_skipped_questions_from_breakoffs(run):
    responses = [
        make_response(),
        make_response(social_weakness=None),
        make_response(mental_health_interview="", care_options=""),
    ]
    assert_rows(
        run("breakoff_funnel", responses=responses)
        .filter("ordinal >= 12")
        .drop("question"),
        [(12, 3, 1, 1), (13, 2, 0, 0), (14, 2, 0, 2)],
    )


def test_disclosure_risk_flags_groups_smaller_than_five(run):
    occupations = ["Baker"] * 5 + ["Nurse"] * 2 + ["Diver"]
    responses = [
        make_response(occupation=name, submitted=str(i))
        for i, name in enumerate(occupations)
    ]
    assert_rows(run("disclosure_risk", responses=responses), [("Aland", 8, 1, 3, 37.5)])


def test_answer_revisions_compare_only_first_and_current_versions(run):
    feed = [
        make_message(1, 1),
        make_message(2, 1, 2, gender="Male"),
        make_message(3, 1, 3, treatment="Yes"),
    ]
    feed += [
        make_message(4, 2),
        make_message(5, 2, 2, treatment="Yes"),
        make_message(6, 2, 3, withdrawn=True),
    ]
    assert_rows(
        run("answer_revisions", response_feed=feed), [("treatment", "No", "Yes", 1)]
    )


def test_breakdown_effect_size_is_one_for_perfect_association(run):
    responses = [
        make_coded_response(),
        make_coded_response(country="Borovia", treatment=1),
    ] * 4
    tests_df = run("breakdown_tests", coded_responses=responses)
    result_df = tests_df.filter("breakdown = 'country' AND question = 'treatment'")
    assert_rows(
        result_df, [("country", "treatment", 8, 1, 4 * 1.5**2 / 2, math.erfc(1.5), 1.0)]
    )


def test_standardized_rates_adjust_for_respondent_mix_by_country(run):
    men = [
        make_coded_response(gender=1, treatment=1),
        make_coded_response(gender=1, country="Borovia"),
    ]
    women = [make_coded_response(treatment=1)] + [
        make_coded_response(country="Borovia")
    ] * 3
    result_df = run("standardized_treatment_rates", coded_responses=men + women)
    assert_rows(
        result_df, [("Aland", 2, 2, 0.75, 2 / 0.75), ("Borovia", 4, 0, 1.25, 0.0)]
    )


def test_pool_waves_applies_spelling_fixes_once_within_jit_limit(run, writes):
    fixes = [
        ("treatment", "No", "Yes"),
        ("treatment", "N", "No"),
        ("gender", "Female", "Woman"),
    ]
    pooled_df = run(
        "pool_waves",
        responses=[
            make_response(),
            make_response(treatment="N"),
            make_response(gender="Male", mood_swings="odd"),
        ],
        spelling_fixes=[
            dict(zip(["column_name", "old_text", "new_text"], fix)) for fix in fixes
        ],
    )
    expected = [(None, 1, 1), (None, 0, 1), (1, 1, None)]
    assert_rows(pooled_df.select("gender", "treatment", "mood_swings"), expected)
    (write,) = [write for write in writes if write.path.endswith("/pooled")]
    assert "isnull(_unlisted" in write.plan
    assert write.settings["spark.sql.codegen.hugeMethodLimit"] == "8000"
