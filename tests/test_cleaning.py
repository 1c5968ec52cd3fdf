import pytest
from pyspark.sql.functions import spark_partition_id

from crosstally.operators import cleaning, encoding, imputation, lookups
from crosstally.plans.preparation.stages import preprocess
from crosstally.questionnaire import ANSWERS, SCALES
from crosstally.runtime.workspace import constant_table
from tests.support import assert_rows, make_response, rows, table


def test_select_columns_reports_all_missing_columns(spark):
    df = constant_table(spark, [], "a int, b int")
    assert cleaning.select_columns(df, ["b", "a"]).columns == ["b", "a"]
    with pytest.raises(ValueError, match="export.csv lacks required columns: x, y"):
        cleaning.select_columns(df, ["x", "a", "y"], source="export.csv")


def test_encodes_binary_and_shared_scales(spark):
    df = constant_table(spark, [("Yes", "Maybe"), ("yes", "No")], "a string, b string")
    assert_rows(encoding.encode_binary(df, ["a", "b"]), [(1, None), (None, 0)])
    encoded_df = encoding.encode_shared_scale(df, ["a", "b"], SCALES["work_interest"])
    assert_rows(encoded_df, [(3, 2), (None, 1)])


def test_decoding_inverts_encoding(spark):
    responses = [
        make_response(**{name: answer})
        for name, scale in SCALES.items()
        for answer in scale
    ]
    raw_df = table(spark, "responses", responses)
    assert_rows(
        encoding.decode_labels(encoding.encode_ordinal(raw_df, SCALES), ANSWERS),
        rows(raw_df),
    )


def test_replace_values_keeps_unmapped_values_and_does_not_chain(spark):
    df = constant_table(spark, [(1,), (2,), (3,), (4,), (None,)], "x int")
    replaced_df = encoding.replace_values(df, "x", {1: 2, 2: 9, 3: None})
    assert rows(replaced_df) == [(2,), (9,), (None,), (4,), (None,)]


@pytest.mark.parametrize("strategy", ["inline", "broadcast", "shuffle"])
def test_lookup_mapping_is_consistent_across_strategies(
    spark, request, monkeypatch, strategy
):
    if strategy == "broadcast":
        monkeypatch.setattr(encoding, "INLINE_ENTRIES", 0)
    if strategy == "shuffle":
        request.getfixturevalue("nothing_is_small")
    df = constant_table(
        spark, [("x", "x"), ("y", None), ("z", "y")], "a string, b string"
    )
    entries = [("a", "x", "z"), ("a", "x", "y"), ("a", "y", "y"), ("c", "x", "w")]
    lookup_df = constant_table(spark, entries, "name string, old string, new string")
    assert_rows(
        encoding.translate_by_table(df, lookup_df, ["a", "b"], count_as="lost"),
        [("y", None, 1), ("y", None, 0), (None, None, 2)],
    )
    assert_rows(
        encoding.replace_by_table(df, lookup_df, ["a", "b"], count_as="changed"),
        [("y", "x", 1), ("y", None, 0), ("z", "y", 0)],
    )


def test_large_lookup_join_spreads_hot_and_null_keys_across_partitions(
    spark, nothing_is_small, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    fact_df = spark.range(0, 3000, 1, 16).selectExpr(key_expr)
    lookup_df = constant_table(
        spark, [(7, "hot"), (None, "none"), (4, "cold")], "key int, tag string"
    )
    joined_df = lookups.lookup_join(fact_df, lookup_df, ["key"])
    assert_rows(
        joined_df.groupBy("tag").count(),
        [("hot", 1001), ("none", 1000), ("cold", 1), (None, 998)],
    )
    partition_counts = (
        joined_df.select("tag", spark_partition_id()).distinct().groupBy("tag").count()
    )
    assert min(dict(rows(partition_counts))[tag] for tag in ("hot", "none")) >= 4


def test_impute_mode_breaks_ties_by_lowest_value_in_column_type(spark):
    records = [
        ("Yes", 10, None),
        ("No", 9, None),
        (None, None, None),
        (None, None, None),
    ]
    df = constant_table(spark, records, "text string, number int, void string")
    imputed_df = imputation.impute_mode(df, df.columns, count_as="filled")
    assert_rows(
        imputed_df,
        [("Yes", 10, None, 0), ("No", 9, None, 0), *[("No", 9, None, 2)] * 2],
    )


def test_group_mode_falls_back_to_overall_mode(spark):
    records = [
        ("a", "Yes"),
        ("a", None),
        ("b", None),
        (None, None),
        (None, "No"),
        ("c", "No"),
    ]
    df = constant_table(spark, records, "key string, answer string")
    imputed_df = imputation.impute_mode_by_group(df, "answer", ["key"]).filter(
        "filled_from IS NOT NULL"
    )
    assert_rows(
        imputed_df,
        [("a", "Yes", "group"), ("b", "No", "overall"), (None, "No", "overall")],
    )


def test_mode_imputation_runs_after_deduplication_without_merging_rows(spark):
    responses = [
        make_response(self_employed=answer)
        for answer in ["No"] * 9 + ["Yes", "NA", None]
    ]
    responses.append(make_response(self_employed="Yes", country="Borea"))
    coded_df = preprocess(table(spark, "responses", responses)).select(
        "country", "self_employed"
    )
    assert_rows(coded_df, [("Aland", 0), ("Aland", 1), ("Aland", 1), ("Borea", 1)])
