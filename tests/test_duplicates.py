from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit

from crosstally.operators import duplicates
from crosstally.runtime.workspace import constant_table
from tests.support import assert_rows

SCHEMA = "a string, b string, c string"
DICTIONARIES = {"a": ["No", "Yes"], "c": ["No", "Maybe", "Yes", "NA"]}
MISSING = ["", "NA"]

cells = st.sampled_from(["No", "Yes", "Maybe", "yes", "x", "", "NA", None])


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(cells, cells, cells), max_size=150), st.integers(1, 5))
def test_packed_counts_match_brute_force(spark, records, num_partitions):
    records += records[::3]
    expected = Counter(
        tuple(None if value in MISSING else value for value in row) for row in records
    )
    df = constant_table(spark, records, SCHEMA).repartition(num_partitions)
    counts_df = duplicates.group_duplicates(df, DICTIONARIES, MISSING).unpack()
    assert_rows(counts_df, [(*row, count) for row, count in expected.items()])


@pytest.mark.parametrize("dictionaries", [None, DICTIONARIES])
def test_deduplication_is_null_safe_and_idempotent(spark, dictionaries):
    df = constant_table(spark, [("No", None, "x")] * 3 + [("x", None, "No")], SCHEMA)
    deduplicated_df = duplicates.drop_duplicate_rows(df, dictionaries)
    assert_rows(deduplicated_df, [("No", None, "x"), ("x", None, "No")])
    assert_rows(duplicates.duplicate_count(df, dictionaries), [(2,)])
    assert_rows(duplicates.duplicate_count(deduplicated_df, dictionaries), [(0,)])


def test_grouping_includes_columns_beyond_bit_packing_capacity(spark):
    columns = [f"question.{i}" for i in range(35)]
    records = [
        ["Yes" if i == yes_index else "No" for i in range(35)]
        for yes_index in range(35)
    ]
    df = spark.createDataFrame(records * 2).toDF(*columns)
    counts_df = duplicates.group_duplicates(
        df, dict.fromkeys(columns, ["No", "Yes"])
    ).unpack()
    assert counts_df.columns == [*columns, "copies"]
    assert_rows(counts_df, [(*row, 2) for row in records])


def test_materialized_rows_unpack_as_text_or_codes(spark):
    df = constant_table(spark, [("No", "abc", "odd")] * 2, SCHEMA)
    materialized = duplicates.group_duplicates(df, DICTIONARIES).stored(
        size=length("b")
    )
    assert_rows(materialized.unpack(), [("No", "abc", "odd", 2, 3)])
    assert_rows(
        materialized.unpack(dict.fromkeys("ac", {"No": 7})), [(7, "abc", None, 2, 3)]
    )


def test_keep_first_uses_composite_sort_key(spark):
    records = [(2, 1, "No"), (1, 9, "No"), (1, 5, "No"), (3, 3, None)]
    df = constant_table(spark, records, "file int, line int, a string")
    deduplicated_df = duplicates.deduplicate_keep_first(
        df, ["file", "line"], DICTIONARIES
    )
    assert_rows(deduplicated_df, [(1, 5, "No"), (3, 3, None)])


def test_row_hash_depends_on_null_position(spark):
    df = constant_table(spark, [("x", None, None), (None, "x", None)], SCHEMA)
    assert df.select(duplicates.row_hash(df.columns)).distinct().count() == 2


def test_duplicate_count_is_exact_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "row_hash", lambda columns: lit(0))
    df = constant_table(spark, [("x", None, None)] * 3 + [(None, "x", None)], SCHEMA)
    assert (
        duplicates.count_duplicates_by_hash(df),
        duplicates.count_duplicates_by_hash(df.distinct()),
    ) == (2, 0)


def test_anti_join_returns_only_new_rows(spark):
    existing_df = constant_table(
        spark, [(str(n), None, None) for n in range(500)], SCHEMA
    )
    incoming_df = constant_table(
        spark, [(str(n), None, None) for n in range(1, 501)], SCHEMA
    )
    assert_rows(
        duplicates.anti_join_rows(incoming_df, existing_df, existing_df.columns),
        [("500", None, None)],
    )
