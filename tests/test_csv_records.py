"""Test multiline CSV parsing against a character-by-character reference parser.

The malformed exports are synthetic.
"""

import csv
import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array_remove, col, lit, transform

from crosstally import cli
from crosstally.catalog import QUERIES
from crosstally.operators.packing import PackedRows
from crosstally.plans.interchange.strict import refuse_malformed_csv
from crosstally.plans.preparation import stages
from crosstally.questionnaire import CSV_HEADERS, RAW_COLUMNS
from crosstally.runtime.workspace import constant_table
from crosstally.sources import csv_files, csv_records
from crosstally.sources.csv_files import read_export_csv
from tests.support import assert_rows, make_response, rows, write_data_dir


def parse_record(text: str) -> tuple[list[str] | None, int]:
    """Return the first record's fields and line count, or ``(None, 1)`` if it is malformed."""
    fields, state = [""], "start"
    for pos, char in enumerate(text):
        if char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif state == "quoted":
            fields[-1] += char
        elif char == "\n":
            return fields, text.count("\n", 0, pos + 1)
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "closed":
            break
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None, 1


def parse_file(lines: list[str]) -> list[tuple[int, list[str] | None]]:
    lines = [lines[0].removeprefix("\ufeff"), *lines[1:]]
    records = []
    line_index = 0
    while line_index < len(lines):
        fields, lines_consumed = parse_record("\n".join([*lines[line_index:], ""]))
        records += [(line_index + 1, fields)] * bool(lines[line_index])
        line_index += lines_consumed
    return records[:1] if records and records[0][1] is None else records


def test_reports_all_parse_errors_and_loads_valid_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "BLOCK_LINES", 4)
    rng = random.Random(0)
    headers = ["a,b,c", '\ufeff"a",b', '"a', "", "\ufeff"]
    files = [
        [rng.choice(headers)]
        + [
            "".join(rng.choices('"",a', k=rng.randrange(5)))
            for _ in range(rng.randrange(14))
        ]
        for _ in range(600)
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in enumerate(files)
        for line_no, text in enumerate(file_lines, 1)
    ]
    errors, rejections, loaded = [], {}, []
    for file_id, records in enumerate(map(parse_file, files)):
        for line_no, fields in records:
            if fields is None:
                errors.append((file_id, line_no, "bad quote", None, None))
            elif len(fields) > len(records[0][1]):
                errors.append(
                    (
                        file_id,
                        line_no,
                        "too many fields",
                        len(records[0][1]),
                        len(fields),
                    )
                )
            else:
                continue
            rejections.setdefault(
                file_id, f"File {file_id} refused: {errors[-1][2]} in line {line_no}"
            )
        loaded += [
            (file_id, *record) for record in records if file_id not in rejections
        ]

    data_dir = write_data_dir(tmp_path / "data", export_lines=lines)
    assert_rows(refuse_malformed_csv(spark, data_dir, str(tmp_path)), errors)
    assert_rows(spark.read.parquet(f"{tmp_path}/run-0001/refusals"), rejections.items())
    assert_rows(
        spark.read.parquet(f"{tmp_path}/run-0001/records").drop("is_header"), loaded
    )


def test_file_with_quoted_newlines_is_split_across_partitions(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 1000})
    jobs = ["Baker", "a\nb", "\n", 'x\r\n"y",\n\nz\r', "1,2\n" * 700, "\ufeffa"]
    written_rows = [
        (str(n), jobs[n % 4 if n % 100 else 4 + n % 3 // 2]) for n in range(300)
    ]
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file).writerows([("Time", "Job"), *written_rows])
    df = read_export_csv(spark, str(tmp_path), {"time": "Time", "job": "Job"})
    assert len(set(rows(df.selectExpr("spark_partition_id()")))) > 2
    assert_rows(df, written_rows)


def test_export_lines_are_materialized_as_small_compressed_files(spark, tmp_path):
    (tmp_path / "export.csv").write_text("Time\n" + "1\n" * 250_000)
    df = read_export_csv(spark, str(tmp_path / "export.csv"), {"time": "Time"})
    assert [path.endswith(".zstd.parquet") for path in df.inputFiles()] == [True, True]
    assert_rows(df.groupBy("time").count(), [("1", 250_000)])


def test_whole_file_parsing_matches_reference_parser(spark):
    rng = random.Random(1)
    files = [
        [rng.choice(["a,b,c", '\ufeff"a",b'])]
        + [
            "".join(rng.choices('"",a', k=rng.randrange(5)))
            for _ in range(rng.randrange(14))
        ]
        for _ in range(2000)
    ]
    texts = ("\n".join(lines) + rng.choice(["", "\n"]) for lines in files)
    contents_df = constant_table(spark, enumerate(texts), "file int, content string")
    records = array_remove(csv_records.split_records(col("content")), "")
    actual = dict(
        contents_df.select(
            "file", transform(records, csv_records.split_fields)
        ).collect()
    )
    for file_id, lines in enumerate(files):
        assert actual[file_id] == [fields for _, fields in parse_file(lines)]


def write_parts(spark, output_dir, *trailing_lines: str) -> list[tuple[str, str]]:
    """Write two CSV files per core (at least eight) in several dialects and return their rows."""
    jobs = [
        "Baker",
        "a\nb",
        "\n",
        'x\r\n"y",\n\nz\r',
        "1,2\n" * 700,
        "\ufeffa",
        "Time,Job",
    ]
    written_rows = []
    for part in range(2 * max(spark.sparkContext.defaultParallelism, 4)):
        part_rows = [(f"{part}.{n}", job) for n, job in enumerate(jobs)] + [
            ("Time", "Job")
        ]
        with open(
            output_dir / f"{part}.csv", "w", newline="", encoding="utf-8"
        ) as csv_file:
            csv_file.write(["", "\ufeff", "\r\n\r\n"][part % 3])
            quoting = csv.QUOTE_ALL if part % 2 else csv.QUOTE_MINIMAL
            csv.writer(csv_file, quoting=quoting).writerows(
                [("Time", "Job"), *part_rows]
            )
            csv_file.writelines(trailing_lines * (part == 0))
        written_rows += part_rows
    return written_rows


@pytest.mark.parametrize(
    "whole_file_bytes, read_in_place", [(10_000, True), (1_000, False)]
)
def test_many_files_are_read_in_place_only_if_small(
    spark, tmp_path, monkeypatch, whole_file_bytes, read_in_place
):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", whole_file_bytes)
    written_rows = write_parts(spark, tmp_path, "\n", "short")
    df = read_export_csv(spark, str(tmp_path), {"time": "Time", "job": "Job"})
    assert all(path.endswith(".csv") for path in df.inputFiles()) == read_in_place
    assert_rows(df, [*written_rows, ("short", None)])


@pytest.mark.parametrize(
    "line, fault", [('1,"a\n', "bad quote"), ("1,a,b\n", "too many fields")]
)
def test_multi_file_parse_error_reports_file_and_record(spark, tmp_path, line, fault):
    write_parts(spark, tmp_path, line, "2,Baker\n")
    with pytest.raises(PySparkException, match=f"{fault} in record 10 of .*/0.csv"):
        read_export_csv(spark, str(tmp_path), {"time": "Time"}).count()


def write_export(output_dir, occupation: str) -> str:
    responses = [
        make_response(),
        make_response(occupation=occupation),
        make_response(),
        make_response(country="Borovia"),
    ]
    lines = [
        CSV_HEADERS.values(),
        *([row[name] for name in RAW_COLUMNS] for row in responses),
    ]
    (output_dir / "responses.csv").write_text(
        "".join(",".join(line) + "\n" for line in lines)
    )
    return str(output_dir / "responses.csv")


@pytest.mark.parametrize(
    "name", ["preprocess_responses", "profile_responses", "study_report"]
)
@pytest.mark.parametrize(
    "job, fault", [('"Baker', "bad quote"), ("Baker, sad", "too many fields")]
)
def test_malformed_export_fails_the_job(spark, tmp_path, name, job, fault):
    write_export(tmp_path, job)
    with pytest.raises(PySparkException, match=f"{fault} in line 3 of .*responses.csv"):
        QUERIES[name](spark, str(tmp_path))


def test_rejected_export_preserves_previous_study_status(spark, tmp_path):
    (tmp_path / "STATUS").write_text("complete\n")
    with pytest.raises(SystemExit, match="bad quote in line 3"):
        cli.main(["study", write_export(tmp_path, '"Baker"s'), str(tmp_path)])
    assert (tmp_path / "STATUS").read_text() == "complete\n"


def test_cleaning_report_detects_failed_deduplication(spark, tmp_path, monkeypatch):
    def skip_deduplication(raw_df):
        return PackedRows(raw_df.withColumn("copies", lit(1)), RAW_COLUMNS, {})

    monkeypatch.setattr(stages, "deduplicate", skip_deduplication)
    cli.main(["prepare", write_export(tmp_path, "Baker"), str(tmp_path)])
    report = json.loads((tmp_path / "cleaning_report.json").read_text())
    assert report["repeated_rows"]["after_deduplication"] == 2


def test_warns_when_no_timestamp_can_be_parsed(spark, tmp_path, caplog):
    data_dir = write_data_dir(
        tmp_path, responses=[make_response(submitted="2014-08-27 11:29:31")]
    )
    QUERIES["preprocess_responses"](spark, data_dir)
    assert "No time is readable" in caplog.text
