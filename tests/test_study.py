"""Tests for the end-to-end study job, its intentional edge-case behavior and the CLI."""

import json
from pathlib import Path

import pyarrow as pa
import pytest

from crosstally import cli
from crosstally.catalog import QUERIES, load_equivalent_sql
from crosstally.plans.interchange import files
from crosstally.plans.interchange.files import read_encoded
from crosstally.plans.study import analyses, job
from crosstally.questionnaire import CSV_HEADERS, RAW_COLUMNS
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    make_coded_response,
    connect_duckdb,
    make_response,
    inject_failure,
    table,
)


def test_study_rerun_after_failure_reports_each_metric_once(
    spark, awkward_data, tmp_path
):
    with inject_failure(job, "replace_table", after_calls=5), pytest.raises(Stopped):
        job.study_report(spark, awkward_data, str(tmp_path))
    assert (tmp_path / "STATUS").read_text() == "running\n"
    report_df = job.study_report(spark, awkward_data, str(tmp_path))
    assert (tmp_path / "STATUS").read_text() == "complete\n"

    conn = connect_duckdb(awkward_data)
    preprocess_sql = load_equivalent_sql(QUERIES["preprocess_responses"])
    assert_matches_sql(read_encoded(spark, f"{tmp_path}/encoded"), conn, preprocess_sql)
    conn.execute(f"CREATE TABLE prepared AS {preprocess_sql}")
    conn.execute("CREATE OR REPLACE VIEW coded_responses AS FROM prepared")
    expected = []
    query_names = [result_dir.name for result_dir in (tmp_path / "results").iterdir()]
    for name in query_names:
        result = pa.table(conn.sql(load_equivalent_sql(QUERIES[name])))
        key_columns = [
            field.name for field in result.schema if field.type == pa.string()
        ]
        for row in result.to_pylist():
            labels = [row.pop(key) for key in key_columns]
            label = None if None in labels else " / ".join(labels)
            for metric, value in row.items():
                expected.append(
                    (name, label, metric, None if value is None else float(value))
                )
    assert len(query_names) == 14
    assert_rows(report_df, expected)


def test_gender_share_and_count_tables_handle_nulls_differently(spark):
    respondents = [
        ("Mixed", 0),
        ("Mixed", 1),
        ("Mixed", None),
        ("Men", 1),
        ("Men", 1),
        (None, 0),
    ]
    responses = [
        make_coded_response(occupation=occupation, gender=gender)
        for occupation, gender in respondents
    ]
    coded_df = table(spark, "coded_responses", responses)
    assert_rows(
        analyses.gender_share_by_occupation(coded_df),
        [("Mixed", 50.0, 50.0), ("Men", None, 100.0)],
    )
    assert_rows(
        analyses.gender_by_occupation(coded_df),
        [
            ("Mixed", 1, 2, 3, 33.33, 66.67),
            ("Men", None, 2, None, None, None),
            (None, 1, None, None, None, None),
        ],
    )
    with pytest.raises(ValueError, match="lacks required columns: occupation, gender"):
        analyses.gender_by_occupation(coded_df.drop("gender", "occupation"))


def test_existing_csv_in_data_dir_is_read_directly(spark, tmp_path):
    csv_path = tmp_path / "coded_responses.csv"
    csv_path.write_text("gender,occupation\n0.0,007\n1.0,007\n,7\n")
    assert_rows(
        QUERIES["gender_by_occupation"](spark, str(tmp_path)),
        [("007", 1, 1, 2, 50.0, 50.0), ("7", None, 1, None, None, None)],
    )
    csv_path.write_text("gender\n1\n")
    with pytest.raises(ValueError, match="lacks required columns: occupation"):
        QUERIES["gender_by_occupation"](spark, str(tmp_path))


def test_analyses_handle_missing_categories_and_null_answers(spark):
    response = make_coded_response(work_interest=None, family_history=None, treatment=1)
    coded_df = table(spark, "coded_responses", [response])
    assert_rows(
        analyses.treatment_by_interest_and_history(coded_df),
        [(1, "Interest & No Family History", 1.0, None, None)],
    )
    assert_rows(
        analyses.treatment_by_gender(coded_df),
        [("Female", 1.0, 1, None, None, 0.0, 1.0)],
    )
    assert_rows(
        analyses.history_by_country(coded_df), [("Aland", 1, 0, 0, 1, 100.0, 0.0, 0.0)]
    )
    assert_rows(
        analyses.treatment_by_season(coded_df).filter("place <= 2"),
        [(1, "Spring", None, None), (2, "Summer", 0.0, 100.0)],
    )


def test_cli_prepare_writes_encoded_data_and_cleaning_report(spark, tmp_path):
    response = make_response(submitted="2014-08-27 11:29:31")
    responses = [
        response,
        response,
        response | {"self_employed": "NA"},
        response | {"submitted": ""},
    ]
    csv_rows = [
        CSV_HEADERS.values(),
        *([row[name] for name in RAW_COLUMNS] for row in responses),
    ]
    export_path = tmp_path / "export.csv"
    output_dir = tmp_path / "output"
    export_path.write_text("".join(",".join(fields) + "\n" for fields in csv_rows))

    cli.main(
        [
            "prepare",
            str(export_path),
            str(output_dir),
            "--time-format",
            "yyyy-MM-dd HH:mm:ss",
        ]
    )
    encoded_df = read_encoded(spark, f"{output_dir}/encoded").select(
        "self_employed", "day_name", "season"
    )
    assert_rows(encoded_df, [(0, "Wednesday", "Summer")] * 2 + [(0, None, "Winter")])
    null_counts = dict.fromkeys(RAW_COLUMNS, 0) | {"submitted": 1}
    assert json.loads((output_dir / "cleaning_report.json").read_text()) == {
        "rows": {"before_deduplication": 4, "after_deduplication": 3},
        "repeated_rows": {"before_deduplication": 1, "after_deduplication": 0},
        "nulls": {
            "before_imputation": null_counts | {"self_employed": 1},
            "after_imputation": null_counts,
        },
        "period": {
            "first_submitted": "2014-08-27 11:29:31",
            "last_submitted": "2014-08-27 11:29:31",
            "readable_count": 2,
            "missing_count": 1,
            "unreadable_count": 0,
        },
    }


def test_cli_study_exits_on_missing_required_column(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        ",".join(name for name in CSV_HEADERS.values() if name != "Gender") + "\n"
    )
    with pytest.raises(SystemExit, match="export.csv lacks required columns: Gender$"):
        cli.main(["study", str(export_path), str(tmp_path / "output")])


def test_cli_lists_and_runs_queries(spark, small_data, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    save_args = ["run", "weekday_crosstab", small_data, "--save", f"{tmp_path}/result"]
    cli.main(save_args)
    sql = load_equivalent_sql(QUERIES["weekday_crosstab"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), connect_duckdb(small_data), sql
    )
    with pytest.raises(SystemExit, match="already exists"):
        cli.main(save_args)
    with pytest.raises(SystemExit, match="writes no files"):
        cli.main(["run", "weekday_crosstab", small_data, "--output-dir", str(tmp_path)])


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []


@pytest.mark.parametrize(
    "name, source",
    [
        ("preprocess_responses", "responses"),
        ("treatment_by_country", "coded_responses"),
        ("gender_by_occupation", "coded_responses"),
        ("infer_csv_schema", "coded_responses"),
    ],
)
def test_large_intermediate_csv_is_compressed(
    spark, awkward_data, monkeypatch, name, source
):
    monkeypatch.setattr(files, "PLAIN_EXPORT_ROWS", 10)
    part_files = spark.read.text(
        files.ensure_csv_path(spark, awkward_data, source)
    ).inputFiles()
    assert part_files and all(path.endswith(".csv.gz") for path in part_files)
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, awkward_data),
        connect_duckdb(awkward_data),
        load_equivalent_sql(query),
    )
