"""Test fitted models against row-by-row reference implementations and on holdout data."""

import json
from collections import Counter
from datetime import datetime
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from crosstally.models import classifier, patterns
from crosstally.models.latent_classes import fit_latent_classes
from crosstally.models.raking import rake
from crosstally.models.rates import fit_rates
from crosstally.models.segments import assign_segments, fit_centres
from crosstally.operators import lookups
from crosstally.plans.modelling import prediction, structure
from crosstally.plans.modelling.sampling import (
    RAKING_COLUMNS,
    raking_weights,
    weighted_answer_shares,
)
from crosstally.questionnaire import (
    CODES,
    QUESTIONS,
    RAW_COLUMNS,
    SCALES,
    SYMPTOMS,
    get_valid_codes,
)
from crosstally.runtime.workspace import constant_table
from crosstally.sources.tables import read_table
from tests.support import (
    SCHEMAS,
    assert_rows,
    make_coded_response,
    distinct_responses,
    load,
    rows,
    write_data_dir,
)


def load_converged_report(output_dir):
    report = json.loads((output_dir / "run-0001/errors.json").read_text())
    assert report.pop("converged") and report.pop("iterations") > 0
    return report


def complete_rows(data_dir, questions):
    responses = load(data_dir, "coded_responses")
    return [
        row for row in responses if all(row[name] in CODES[name] for name in questions)
    ]


def test_pattern_totals_match_in_local_and_distributed_modes(
    spark, awkward_data, monkeypatch
):
    coded_df = read_table(spark, awkward_data, "coded_responses")
    codes = get_valid_codes(*SYMPTOMS)
    local = patterns.PatternTable.of_codes(coded_df, codes)
    monkeypatch.setattr(patterns, "FETCHED_PATTERNS", 0)
    distributed = patterns.PatternTable.of_codes(coded_df, codes)

    def count_cooccurrences(indicators, counts):
        return (indicators.T * counts) @ indicators

    assert np.array_equal(
        local.total(count_cooccurrences), distributed.total(count_cooccurrences)
    )
    assert all(map(np.array_equal, local.draw(seed=7), distributed.draw(seed=7)))


def test_odds_model_has_zero_penalised_loss_gradient(spark, any_data):
    complete_cases = complete_rows(any_data, QUESTIONS)
    terms = rows(structure.treatment_odds_model(spark, any_data))
    assert len(terms) == (
        25 if {row["treatment"] for row in complete_cases} == {0, 1} else 0
    )
    if terms:
        design = np.array(
            [[row.get(q, 0) == code for q, code, *_ in terms] for row in complete_cases]
        )
        coefficients = np.log([ratio for *_, ratio in terms])
        residuals = 1 / (1 + np.exp(-(design @ coefficients))) - [
            row["treatment"] for row in complete_cases
        ]
        penalty = coefficients * [question != "intercept" for question, *_ in terms]
        assert np.abs(design.T @ residuals + penalty).max() < 1e-6
        assert design.sum(axis=0).tolist() == [n for _, _, n, _ in terms]


def test_odds_ratios_require_both_outcomes_and_stay_finite_under_separation(
    spark, tmp_path
):
    untreated = [make_coded_response()] * 500
    treated = [make_coded_response(treatment=1, gender=1)] * 500
    single_class_dir = write_data_dir(tmp_path / "one", coded_responses=untreated)
    assert structure.treatment_odds_model(spark, single_class_dir).isEmpty()
    separable_dir = write_data_dir(
        tmp_path / "both", coded_responses=untreated + treated
    )
    ratios = {
        term[0]: term[3]
        for term in rows(structure.treatment_odds_model(spark, separable_dir))
    }
    assert 100 < ratios["gender"] < 10_000 and ratios["care_options"] == 1


def test_segments_converge_and_cover_all_complete_rows(spark, any_data, tmp_path):
    complete_cases = np.array(
        [[row[q] for q in SYMPTOMS] for row in complete_rows(any_data, SYMPTOMS)]
    )
    segments = sorted(rows(structure.answer_segments(spark, any_data, str(tmp_path))))
    assert spark.read.parquet(
        f"{tmp_path}/run-0001/segmented_responses"
    ).count() == len(complete_cases)
    assert [segment[0] for segment in segments] == (
        [1, 2, 3, 4] if len(complete_cases) else []
    )
    distances = np.array(
        [(complete_cases != segment[1:-2]).sum(axis=1) for segment in segments]
    )
    for segment_id, *centre, n, mismatches in segments:
        is_member = distances.argmin(axis=0) == segment_id - 1
        assert (n, mismatches) == (
            is_member.sum(),
            distances[segment_id - 1, is_member].sum(),
        )
        for code, answers in zip(centre, complete_cases[is_member].T):
            assert (answers == code).sum() == np.bincount(answers).max()


@pytest.mark.parametrize("different", [2, 18])
def test_centres_match_brute_force_optimum(spark, different):
    codes = {"a": (1, 2, 3), "b": (1, 2, 3), "c": (0, 1)}
    all_patterns = np.array(list(product(*codes.values())))
    answers = all_patterns[:different].repeat(
        np.random.default_rng(5).integers(1, 30, different), axis=0
    )
    df = constant_table(spark, answers.tolist(), "a int, b int, c int")
    centres = fit_centres(df, codes, k=3)
    distances = (all_patterns[:, None] != answers).sum(axis=2)
    optimum = min(np.min(subset, axis=0).sum() for subset in combinations(distances, 3))
    assert len(centres) == min(3, different)
    assert_rows(
        assign_segments(df, centres).groupBy().sum("mismatches"), [(int(optimum),)]
    )


def em_step_log_likelihoods(model, responses):
    """Return a latent class model's mean log-likelihood before and after one EM step."""
    item_probs = model.pivot(
        index=["question", "code"], columns="class_number", values="probability"
    )
    priors = model.groupby("class_number").class_share.first().to_numpy()
    indicators = np.array(
        [[row[q] == code for q, code in item_probs.index] for row in responses], float
    )
    indicators = indicators[indicators.any(axis=1)]
    log_likelihoods = []
    for _ in range(2):
        joint = np.exp(indicators @ np.log(item_probs.to_numpy() + 1e-300)) * priors
        log_likelihoods.append(np.log(joint.sum(axis=1)).mean())
        posteriors = joint / joint.sum(axis=1, keepdims=True)
        soft_counts = pd.DataFrame(
            indicators.T @ posteriors + 1e-300, index=item_probs.index
        )
        item_probs, priors = soft_counts / soft_counts.groupby("question").transform(
            "sum"
        ), posteriors.mean(axis=0)
    return log_likelihoods


def test_latent_classes_converge_and_outperform_two_class_model(spark, any_data):
    model = structure.latent_answer_classes(spark, any_data).toPandas()
    priors = model.groupby("class_number").class_share.first()
    assert (
        len(model) == 100
        and priors.is_monotonic_decreasing
        and priors.sum() == pytest.approx(1)
    )
    assert np.allclose(model.groupby(["class_number", "question"]).probability.sum(), 1)
    if responses := load(any_data, "coded_responses"):
        fitted_loglik, next_loglik = em_step_log_likelihoods(model, responses)
        coded_df = read_table(spark, any_data, "coded_responses")
        two_class_model = fit_latent_classes(
            coded_df, get_valid_codes(*SYMPTOMS), classes=2
        ).toPandas()
        assert next_loglik - fitted_loglik < 1e-6
        assert fitted_loglik > em_step_log_likelihoods(two_class_model, responses)[0]


def test_small_pattern_table_is_collected_regardless_of_code_space_size(
    spark, small_data, monkeypatch
):
    coded_df = read_table(spark, small_data, "coded_responses")
    monkeypatch.setattr(type(coded_df), "mapInArrow", None)
    model = fit_latent_classes(coded_df, CODES, classes=3).toPandas()
    responses = load(small_data, "coded_responses")
    fitted_loglik, next_loglik = em_step_log_likelihoods(model, responses)
    assert next_loglik - fitted_loglik < 1e-6


def test_latent_classes_match_in_local_and_distributed_modes(
    spark, small_data, monkeypatch
):
    coded_df = read_table(spark, small_data, "coded_responses")
    codes = get_valid_codes(*SYMPTOMS)
    local = fit_latent_classes(coded_df, codes, classes=2).toPandas()
    monkeypatch.setattr(patterns, "FETCHED_PATTERNS", 0)
    distributed = fit_latent_classes(coded_df, codes, classes=2).toPandas()
    pd.testing.assert_frame_equal(local, distributed, atol=1e-4)


def rake_row_by_row(responses, population_counts, sweeps):
    weights = pd.Series(1.0, responses.index)
    for column in [*responses.columns] * sweeps:
        categories = responses[column]
        population = sum(
            population_counts[column, category] for category in categories.unique()
        )
        targets = [
            len(responses) * population_counts[column, name] / population
            for name in categories
        ]
        weights *= targets / weights.groupby(categories).transform("sum")
    return weights


def test_raking_matches_reference_implementation(spark, any_data, tmp_path):
    population_counts = {
        (c, k): n
        for c, k, n in map(dict.values, load(any_data, "population_margins"))
        if n
    }
    eligible_rows = [
        row
        for row in distinct_responses(any_data)
        if all((column, row[column]) in population_counts for column in RAKING_COLUMNS)
    ]
    result_df = raking_weights(spark, any_data, str(tmp_path))
    report = json.loads((tmp_path / "run-0001/raking.json").read_text())
    assert report["converged"]
    assert spark.read.parquet(f"{tmp_path}/run-0001/weighted_responses").count() == len(
        eligible_rows
    )

    responses = pd.DataFrame(eligible_rows, columns=RAW_COLUMNS)
    responses["weight"] = rake_row_by_row(
        responses[list(RAKING_COLUMNS)], population_counts, report["sweeps"]
    )
    refined_weights = rake_row_by_row(
        responses[list(RAKING_COLUMNS)], population_counts, report["sweeps"] + 5
    )
    assert np.allclose(responses.weight, refined_weights, rtol=1e-8, atol=0)
    expected = [
        (
            *key,
            len(cell),
            cell.weight.iloc[0],
            cell.weight[cell.treatment == "Yes"].sum(),
        )
        for key, cell in responses.groupby(list(RAKING_COLUMNS))
    ]
    assert_rows(result_df, expected)


def test_weighted_shares_are_consistent_with_saved_weights(
    spark, awkward_data, tmp_path
):
    raking_weights(spark, awkward_data, str(tmp_path))
    saved_pdf = spark.read.parquet(f"{tmp_path}/run-0001/weighted_responses").toPandas()
    expected = []
    for question, scale in SCALES.items():
        valid_pdf = saved_pdf[saved_pdf[question].isin(list(scale))]
        for answer, code in scale.items():
            is_match = valid_pdf[question] == answer
            weighted_share = np.average(is_match, weights=valid_pdf.weight)
            expected.append(
                (
                    question,
                    code,
                    int(is_match.sum()),
                    100 * is_match.mean(),
                    100 * weighted_share,
                )
            )
    assert_rows(weighted_answer_shares(spark, awkward_data), expected)


def test_raking_reports_non_convergence_for_infeasible_targets(spark):
    records = [("x", "x"), ("y", "y"), ("y", "y")]
    population_counts = {
        ("a", "x"): 1,
        ("a", "y"): 10**6,
        ("b", "x"): 10**6,
        ("b", "y"): 1,
    }
    margins = [(*category, n) for category, n in population_counts.items()]
    result = rake(
        constant_table(spark, records, "a string, b string"),
        constant_table(spark, margins, SCHEMAS["population_margins"]),
        ["a", "b"],
    )
    assert (result.sweeps, result.converged) == (200, False)
    weights = rake_row_by_row(
        pd.DataFrame(records, columns=["a", "b"]), population_counts, sweeps=200
    )
    assert_rows(
        result.weighted, [(*record, weight) for record, weight in zip(records, weights)]
    )


def is_held_out(timestamp):
    return timestamp is not None and timestamp.day % 5 == 0


def test_treatment_model_outperforms_baseline(spark, medium_data, tmp_path):
    scored_df = prediction.predict_treatment(spark, medium_data, str(tmp_path))
    labelled_rows = complete_rows(medium_data, ["treatment"])
    holdout_rows = [row for row in labelled_rows if is_held_out(row["submitted"])]
    assert_rows(scored_df.drop("probability"), map(dict.values, holdout_rows))

    def get_group_key(row):
        questions = ("family_history", "care_options")
        return tuple(
            row[name] if row[name] in CODES[name] else None for name in questions
        )

    train_rows = [row for row in labelled_rows if not is_held_out(row["submitted"])]
    group_sizes = Counter(map(get_group_key, train_rows))
    treated_counts = Counter(
        get_group_key(row) for row in train_rows if row["treatment"]
    )
    rates = {key: treated_counts[key] / n for key, n in group_sizes.items()}
    base_rate = treated_counts.total() / group_sizes.total()
    baseline_mse = np.mean(
        [
            (rates.get(get_group_key(r), base_rate) - r["treatment"]) ** 2
            for r in holdout_rows
        ]
    )
    model_mse = np.mean(
        [(p - y) ** 2 for p, y in rows(scored_df.select("probability", "treatment"))]
    )
    assert model_mse < 0.95 * baseline_mse
    assert load_converged_report(tmp_path) == pytest.approx(
        {
            "rows": len(holdout_rows),
            "model_error": model_mse,
            "baseline_error": baseline_mse,
        }
    )


def test_holdout_labels_do_not_leak_into_treatment_model(spark, awkward_data, tmp_path):
    flipped_rows = [
        (
            row | {"treatment": 1 - row["treatment"]}
            if is_held_out(row["submitted"])
            else row
        )
        for row in complete_rows(awkward_data, ["treatment"])
    ]
    output_dir = str(tmp_path / "output")
    expected = rows(
        prediction.predict_treatment(spark, awkward_data, output_dir).drop("treatment")
    )
    assert all(0 < row[-1] < 1 for row in expected)
    flipped_dir = write_data_dir(tmp_path / "flipped", coded_responses=flipped_rows)
    assert_rows(
        prediction.predict_treatment(spark, flipped_dir, output_dir).drop("treatment"),
        expected,
    )


def test_rows_are_scored_with_empty_training_set(spark, tmp_path):
    holdout_row = make_coded_response(submitted=datetime(2020, 1, 5))
    data_dir = write_data_dir(tmp_path, coded_responses=[holdout_row])
    assert_rows(
        prediction.predict_treatment(spark, data_dir).select("probability"), [(0.5,)]
    )
    assert prediction.treatment_factor_ranking(spark, data_dir).isEmpty()


def test_constant_features_have_zero_importance(spark, tmp_path):
    responses = [make_coded_response()] * 3 + [
        make_coded_response(submitted=datetime(2020, 1, 5))
    ]
    data_dir = write_data_dir(tmp_path, coded_responses=responses)
    ranking_df = prediction.treatment_factor_ranking(spark, data_dir)
    assert_rows(ranking_df.select("error_increase"), [(0.0,)] * 15)


def test_model_imputation_fills_all_nulls_and_outperforms_occupation_baseline(
    spark, any_data, tmp_path
):
    scored_pdf = prediction.impute_self_employed_model(
        spark, any_data, str(tmp_path)
    ).toPandas()
    responses = pd.DataFrame(distinct_responses(any_data), columns=RAW_COLUMNS)
    imputed_pdf = spark.read.parquet(f"{tmp_path}/run-0001/filled_responses").toPandas()
    null_count = responses.self_employed.isna().sum()
    assert (len(imputed_pdf), imputed_pdf.imputed.sum()) == (len(responses), null_count)
    assert (
        imputed_pdf.self_employed.notna().all()
        and scored_pdf.self_employed.isna().sum() == null_count
    )
    assert scored_pdf.probability.between(0, 1).all()
    assert ((scored_pdf.probability > 0.5) == (scored_pdf.predicted == "Yes")).all()

    holdout_pdf = scored_pdf.dropna(subset="self_employed")
    if len(holdout_pdf) >= 1000:
        labelled_pdf = responses[responses.self_employed.isin(["No", "Yes"])]
        train_pdf = pd.concat([labelled_pdf, holdout_pdf]).drop_duplicates(
            RAW_COLUMNS, keep=False
        )
        y_train = train_pdf.self_employed == "Yes"
        y_holdout = holdout_pdf.self_employed == "Yes"
        rates = (
            y_train.groupby(train_pdf.occupation)
            .agg(["mean", "size"])
            .query("size >= 50")["mean"]
        )
        baseline_mse = (
            (holdout_pdf.occupation.map(rates).fillna(y_train.mean()) - y_holdout) ** 2
        ).mean()
        model_mse = ((holdout_pdf.probability - y_holdout) ** 2).mean()
        assert model_mse <= baseline_mse
        assert load_converged_report(tmp_path) == pytest.approx(
            {
                "rows": len(holdout_pdf),
                "model_error": model_mse,
                "mode_error": y_holdout.mean(),
            }
        )


def test_factor_ranking_detects_feature_interactions(spark, tmp_path):
    rng = np.random.default_rng(2)
    responses = []
    for i in range(3000):
        answers = {name: int(rng.choice(codes)) for name, codes in CODES.items()}
        answers["treatment"] = answers["gender"] ^ answers["coping_struggles"]
        day = datetime(2020, 1, 1 + i % 28)
        responses.append(
            make_coded_response(
                **answers, submitted=day, occupation=f"job {i}", country=None
            )
        )
    data_dir = write_data_dir(tmp_path, coded_responses=responses)
    ranking_df = prediction.treatment_factor_ranking(spark, data_dir)
    ranks, factors, _, importances = zip(*sorted(rows(ranking_df)))
    assert ranks == tuple(range(1, 16))
    assert (
        set(factors[:2]) == {"gender", "coping_struggles"}
        and importances[1] > 5 * importances[2]
    )


@pytest.mark.parametrize("factor", ["occupation", "country"])
def test_uniform_high_cardinality_feature_can_rank_first(spark, tmp_path, factor):
    rng, responses = np.random.default_rng(3), []
    for i in range(5000):
        answers = {name: int(rng.choice(codes)) for name, codes in CODES.items()}
        answers |= {factor: f"value {i % 250}", "treatment": i % 2}
        responses.append(
            make_coded_response(**answers, submitted=datetime(2020, 1, 1 + i % 27))
        )
    data_dir = write_data_dir(tmp_path, coded_responses=responses)
    first, second, *_ = sorted(
        rows(prediction.treatment_factor_ranking(spark, data_dir))
    )
    assert first[1] == factor and first[3] > 0.2 > 20 * second[3]


def test_training_partition_size_stays_bounded_as_data_grows(spark, monkeypatch):
    original_fit = classifier.LogisticRegression.fit
    partition_sizes = []

    def spy_fit(estimator, examples_df):
        partition_sizes.extend(
            n for _, n in examples_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, examples_df)

    monkeypatch.setattr(classifier.LogisticRegression, "fit", spy_fit)
    monkeypatch.setattr(classifier, "EXAMPLES_PER_TASK", 100)
    num_rows = 300 * spark.sparkContext.defaultParallelism
    train_df = spark.range(num_rows).selectExpr(
        "id", "id % 2 AS answer", "STRING(id % 7) AS job"
    )
    features = classifier.FeatureSpec({"answer": [0, 1]}, ["job"])
    model = classifier.fit_classifier(train_df, features, expr("id % 4 = 0"))
    assert model.fit["converged"]
    assert sum(partition_sizes) == num_rows + 2 and max(partition_sizes) <= 150


def test_rows_in_frequent_categories_are_not_shuffled(spark, monkeypatch):
    job_expr = "IF(id < 30000, nullif(STRING(id % 3), '0'), 'rare ' || id) AS job"
    train_df = spark.range(30_500).selectExpr("id", job_expr)
    rates = fit_rates(train_df, ["job"], expr("id % 4 = 0"))
    expected = rows(rates.attach(train_df, training=True))
    original_salt = lookups._salt_hot_keys
    shuffled_counts = []

    def spy_salt_hot_keys(facts, lookup, keys):
        shuffled_counts.append(facts.count())
        return original_salt(facts, lookup, keys)

    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(lookups, "_salt_hot_keys", spy_salt_hot_keys)
    assert_rows(rates.attach(train_df, training=True), expected)
    assert shuffled_counts == [500]
