"""Test the physical plan properties that queries rely on to scale."""

import re

import pytest

from crosstally.catalog import QUERIES
from crosstally.plans.preparation.stages import preprocess
from crosstally.sources.tables import read_table

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def get_executed_plan(df, mode="simple"):
        df.collect()
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return get_executed_plan


def final_operators(plan):
    """Return the plan text without the initial plans replaced by adaptive query execution."""
    final_lines, skip_depth = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is not None and depth >= skip_depth:
            continue
        skip_depth = depth if "== Initial Plan ==" in line else None
        final_lines.append(line[depth:])
    return "\n".join(final_lines)


@pytest.mark.parametrize(
    "name",
    [
        "impute_modes",
        "describe_columns",
        "missing_patterns",
        "treatment_by_gender",
        "contingency_table",
        "answer_correlations",
        "gender_test_by_country",
        "banner_tables",
    ],
)
def test_plan_has_single_scan_and_no_cross_join_or_python_udf(
    spark, small_data, explain, name
):
    plan = final_operators(explain(QUERIES[name](spark, small_data)))
    assert plan.count("FileScan") == 1
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)


@pytest.mark.parametrize(
    "name", ["chi_square_all_pairs", "breakdown_tests", "cleaning_impact"]
)
def test_reused_counts_are_materialized(spark, small_data, name):
    assert not any(
        "responses" in path for path in QUERIES[name](spark, small_data).inputFiles()
    )


def test_preprocess_shuffles_packed_rows_once(spark, small_data, explain):
    plan = final_operators(
        explain(preprocess(read_table(spark, small_data, "responses")))
    )
    (shuffle_keys,) = re.findall(
        r"^Exchange hashpartitioning\((submitted.*?)\)", plan, re.MULTILINE
    )
    assert (
        " ".join(re.findall(r"(\w+)#", shuffle_keys))
        == "submitted country occupation _unlisted _key"
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_data, explain):
    plan = explain(QUERIES["weekday_crosstab"](spark, small_data), "formatted")
    assert "ReadSchema: struct<country:string,day_name:string>" in plan
    assert "PushedFilters: [IsNotNull(country), In(day_name" in plan


@pytest.mark.parametrize(
    "name", ["encode_with_codebook", "decode_labels", "replace_values"]
)
def test_small_lookup_tables_avoid_joins(spark, small_data, explain, name):
    assert "Exchange" not in explain(QUERIES[name](spark, small_data))


@pytest.mark.parametrize(
    "name",
    [
        "history_by_country",
        "impute_modes",
        "encode_with_codebook",
        "replace_values",
        "wave_comparison",
        "banner_tables",
        "answer_correlations",
        "read_raw_csv",
    ],
)
def test_codegen_methods_stay_within_jit_limit(spark, small_data, explain, name):
    code = explain(QUERIES[name](spark, small_data), "codegen")
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", code)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) <= MAX_JIT_METHOD_BYTES
