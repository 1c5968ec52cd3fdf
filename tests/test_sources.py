import csv
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id

from crosstally.questionnaire import RAW_COLUMNS
from crosstally.runtime import workspace
from crosstally.runtime.session import run_concurrently
from crosstally.runtime.workspace import constant_table
from crosstally.sources import csv_files, export_lines
from crosstally.sources.outputs import replace_table
from crosstally.sources.tables import read_table_balanced
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import assert_rows, make_response, rows, write_data_dir

READ_ERRORS = (PySparkException, Py4JJavaError)
HEADERS = {"time": "Time", "job": "Job"}


def test_write_csv_round_trips_through_stdlib_and_spark_readers(spark, tmp_path):
    records = [(text, None, datetime(2020, 8, 7, 1, 29)) for text in EDGE_CASE_STRINGS]
    records.append((None, 9, datetime(2020, 8, 7, 1, 29, 0, 250000)))
    df = constant_table(spark, records, "text string, code int, time timestamp_ntz")
    csv_files.write_csv(df.limit(2), str(tmp_path))
    csv_files.write_csv(df, str(tmp_path), rows_per_file=3)

    actual = []
    for part_file in tmp_path.glob("part-*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == df.columns and len(data_rows) <= 3
        actual += data_rows
    expected = [[text, "", "2020-08-07 01:29:00"] for text in EDGE_CASE_STRINGS]
    assert sorted(actual) == sorted([*expected, ["", "9", "2020-08-07 01:29:00.25"]])
    assert_rows(csv_files.read_typed_csv(spark, str(tmp_path), df.schema), records)


def test_read_export_csv_maps_columns_by_header_name(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_bytes(
        '\ufeffJob,,Time\r\n"a, ""b""",x,NA\r\n back\\ ,x\r\n'.encode()
    )
    df = csv_files.read_export_csv(spark, str(export_path), HEADERS, ["NA"])
    assert df.columns == ["time", "job"]
    assert_rows(df, [(None, 'a, "b"'), (None, " back\\ ")])
    with pytest.raises(ValueError, match="lacks required columns: Age"):
        csv_files.read_export_csv(spark, str(export_path), HEADERS | {"age": "Age"})


def test_read_export_csv_splits_single_file_into_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 500})
    (tmp_path / "a.csv").write_text(
        "Time,Job\n" + "".join(f"{n},Baker\n" for n in range(300))
    )
    df = csv_files.read_export_csv(spark, str(tmp_path), HEADERS)
    assert df.rdd.getNumPartitions() > 4
    assert_rows(df, [(str(n), "Baker") for n in range(300)])


def test_read_export_csv_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Time,Job\n1,Baker\n")
    (tmp_path / "b.csv").write_text("Job,Time\nNurse,2\n")
    with pytest.raises(READ_ERRORS):
        csv_files.read_export_csv(spark, str(tmp_path), HEADERS).collect()


def test_read_typed_csv_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code\n1\nYes\n")
    with pytest.raises(READ_ERRORS):
        csv_files.read_typed_csv(spark, str(tmp_path), "code int").collect()


def test_schema_inference_preserves_declared_text_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("job,code,share\n007,1,0.5\n7,,1\n")
    df = csv_files.read_inferred_csv(spark, str(tmp_path), text_columns=["job"])
    assert df.dtypes == [("job", "string"), ("code", "int"), ("share", "double")]
    assert_rows(df, [("007", 1, 0.5), ("7", None, 1.0)])


def test_split_fields_follows_csv_quoting_rules(spark):
    repeat_count = 50_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","c""d",""': ["a,b", 'c"d', ""],
        'a"b, "c,d\\': ['a"b', ' "c', "d\\"],
        '"a\\",b': ["a\\", "b"],
        '"open,b': None,
        '"a"b,c': None,
        '"' + 'x""' * repeat_count + '"': ['x"' * repeat_count],
        '"",' * repeat_count: [""] * (repeat_count + 1),
    }
    lines_df = constant_table(spark, [(line,) for line in cases], "line string")
    actual = rows(lines_df.select(export_lines.split_fields(col("line"))))
    assert [fields for (fields,) in actual] == list(cases.values())


def test_parse_exports_reports_reason_for_each_rejected_line(spark):
    files = {
        1: ["Job,Time", "Baker,1", '"open', "a,b,c", "", "Nurse"],
        2: ["Job,Job", "Baker,Nurse"],
        3: [None, "Baker,1"],
        4: ["Job"],
    }
    records = [
        (f, n, text)
        for f in files
        for n, text in enumerate(files[f], 1)
        if text is not None
    ]
    lines_df = constant_table(
        spark, records, "file_id int, line_no int, line_text string"
    )
    parsed = export_lines.parse_exports(lines_df, HEADERS)
    assert_rows(parsed.rows, [(1, 2, "1", "Baker"), (1, 6, None, "Nurse")])
    assert_rows(
        parsed.rejected,
        [
            (1, 3, '"open', "broken quoting"),
            (1, 4, "a,b,c", "more fields than the header"),
            (2, 1, "Job,Job", "unusable file: header lacks Time; header repeats Job"),
            (
                2,
                2,
                "Baker,Nurse",
                "unusable file: header lacks Time; header repeats Job",
            ),
            (3, 2, "Baker,1", "unusable file: no header"),
            (4, 1, "Job", "unusable file: header lacks Time"),
        ],
    )


@pytest.mark.parametrize("write", [replace_table, csv_files.write_csv])
def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path, write):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    for target in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(target))
    assert unrelated_file.read_text() == "keep"


def test_write_csv_does_not_overwrite_parquet_table(spark, tmp_path):
    parquet_df = replace_table(spark.range(3), str(tmp_path))
    with pytest.raises(FileExistsError):
        csv_files.write_csv(parquet_df, str(tmp_path))
    assert parquet_df.count() == 3


def test_read_table_balanced_partitions_identical_rows_evenly(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, responses=[make_response()] * 4000)
    balanced_df = read_table_balanced(spark, data_dir, "responses")
    sizes = [
        size for _, size in rows(balanced_df.groupBy(spark_partition_id()).count())
    ]
    assert balanced_df.columns == list(RAW_COLUMNS)
    assert (
        sum(sizes) == 4000
        and max(sizes) < 1.3 * 4000 / balanced_df.rdd.getNumPartitions()
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    df = workspace.materialize(spark.range(3), "numbers")
    assert_rows(df, [(0,), (1,), (2,)])
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_dirs_even_on_failure(spark):
    def create_dir():
        return Path(workspace.create_scratch_folder(spark, "scoped"))

    unscoped_dir = create_dir()
    with pytest.raises(InterruptedError), workspace.scratch_scope():
        scoped_dirs = [create_dir(), *run_concurrently(spark, [create_dir, create_dir])]
        with workspace.scratch_scope():
            nested_dir = create_dir()
        assert all(map(Path.exists, scoped_dirs)) and not nested_dir.exists()
        raise InterruptedError
    assert (
        unscoped_dir.exists()
        and create_dir().exists()
        and not any(map(Path.exists, scoped_dirs))
    )


def test_materialized_result_survives_cleanup_of_temporary_source(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with workspace.short_lived(
        workspace.materialize, spark.range(3), "passing"
    ) as temp_df:
        doubled_df = workspace.materialize(
            temp_df.selectExpr("2 * id AS id"), "doubled"
        )
        assert list(checkpoint_dir.glob("passing-*"))
    assert not list(checkpoint_dir.glob("passing-*"))
    assert_rows(doubled_df, [(0,), (2,), (4,)])


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
