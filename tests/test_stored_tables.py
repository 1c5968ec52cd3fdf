"""Tests for incremental jobs: out-of-order batches, idempotency and failure recovery."""

import json
import re
from datetime import datetime
from itertools import permutations

import pytest

from crosstally.plans.maintenance import corrections, deliveries, waves
from crosstally.plans.preparation.validation import validate_responses
from crosstally.questionnaire import CODED_SCHEMA, CSV_HEADERS
from crosstally.runtime.workspace import constant_table
from crosstally.sources import stored_tables
from crosstally.sources.monthly_folders import PARTITION_COLUMNS, read_by_month
from crosstally.sources.stored_tables import KeyedTable, StoredTable, TotalsTable
from crosstally.sources.tables import read_table
from tests.support import (
    Stopped,
    assert_rows,
    make_coded_response,
    make_response,
    make_message,
    rows,
    inject_failure,
    table,
    write_data_dir,
)

COUNTS_SCHEMA = "key string, n bigint"


def test_keyed_table_keeps_latest_row_across_compactions(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], compact_after=3)

    expected = {}
    for batch_id, keys in enumerate(["ab", "b", ["a", "b", None], "c", [None], "ca"]):
        open_table().upsert(
            constant_table(spark, [(k, batch_id) for k in keys], COUNTS_SCHEMA),
            f"b{batch_id}",
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert_rows(open_table().read(), expected.items())
    obsolete_dirs = open_table().obsolete_folders()
    active_files = open_table().read().inputFiles()
    assert len(obsolete_dirs) == 4
    assert not any(
        directory in path for directory in obsolete_dirs for path in active_files
    )


def test_single_key_upsert_reads_and_rewrites_one_partition(spark, tmp_path):
    path = str(tmp_path)
    schema = "key bigint, n bigint"
    target = KeyedTable(
        spark, path, schema, ["key"], partition="key div 10", compact_after=1
    )
    target.upsert(spark.range(40).selectExpr("id AS key", "0L AS n"), "start")
    files_before = set(target.read().inputFiles())
    update_df = constant_table(spark, [(25, 1)], schema)
    assert_rows(target.read(near=update_df), [(key, 0) for key in range(20, 30)])
    target.upsert(update_df, "change")
    assert (
        len(files_before ^ set(target.read().inputFiles())) == 2
        and len(files_before) == 4
    )
    assert_rows(target.read(), [(key, int(key == 25)) for key in range(40)])


def test_compaction_limits_directory_count_after_many_appends(spark, tmp_path):
    for batch_id in [*range(50), 3]:
        target = StoredTable(spark, str(tmp_path), "id bigint")
        target.append(spark.range(batch_id, batch_id + 1, 1, 1), f"batch-{batch_id}")
    assert (
        len({path.rpartition("/")[0] for path in target.read().inputFiles()}) == 6 + 2
    )
    assert_rows(target.read(), [(batch_id,) for batch_id in range(50)])


def test_totals_table_counts_each_batch_once_across_compactions(spark, tmp_path):
    counts_df = constant_table(spark, [("a", 1), (None, 10)], COUNTS_SCHEMA)
    for batch_label in "abcadb":
        totals = TotalsTable(
            spark, str(tmp_path), COUNTS_SCHEMA, ["key"], compact_after=2
        )
        totals.add(counts_df, batch_label)
    assert_rows(totals.read(), [("a", 4), (None, 40)])
    with pytest.raises(ValueError, match="label"):
        totals.add(counts_df, "../elsewhere")


BATCHES = [
    [
        make_message(1, 1, country="first"),
        make_message(2, 2),
        make_message(3, 3, withdrawn=True),
    ],
    [
        make_message(4, 1, 2, country="loses the tie"),
        make_message(5, 2, 2, withdrawn=True),
    ],
    [make_message(6, 1, 2, country="NA"), make_message(7, 3, 2, country="back")] * 2,
]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2] + [(2, 1, 0, 1)])
def test_corrections_are_independent_of_batch_order(spark, tmp_path, order):
    target = corrections.correction_table(spark, str(tmp_path))
    for index in order:
        corrections.merge_messages(
            target, table(spark, "response_feed", BATCHES[index])
        )
    current_df = corrections.current_responses(target).select(
        "response_id", "message_id", "country"
    )
    assert_rows(current_df, [(1, 6, None), (3, 7, "back")])


def test_failed_merge_preserves_last_committed_state(spark, tmp_path):
    def merge_batch(messages):
        target = corrections.correction_table(spark, str(tmp_path))
        corrections.merge_messages(target, table(spark, "response_feed", messages))

    def read_current_message_ids():
        target = corrections.correction_table(spark, str(tmp_path))
        return corrections.current_responses(target).select("message_id")

    merge_batch(BATCHES[0])
    with inject_failure(stored_tables, "write_text"), pytest.raises(Stopped):
        merge_batch(BATCHES[1])
    assert_rows(read_current_message_ids(), [(1,), (2,)])
    merge_batch(BATCHES[1])
    assert_rows(read_current_message_ids(), [(4,)])


@pytest.mark.parametrize("files_written", [2, 3])
def test_ingest_delivery_is_idempotent_after_failure(spark, tmp_path, files_written):
    csv_lines = [
        ",".join(CSV_HEADERS.values()),
        "today",
        "today,NA",
        '"broken',
        "tomorrow",
    ]
    records = [
        {"file_id": 1, "line_no": n, "line_text": text}
        for n, text in enumerate(csv_lines, 1)
    ]
    lines_df = table(spark, "export_lines", records)
    output_dir = str(tmp_path)
    with inject_failure(
        stored_tables, "write_text", after_calls=files_written
    ), pytest.raises(Stopped):
        deliveries.ingest_delivery(lines_df, output_dir, "monday")
    added_dfs = [
        deliveries.ingest_delivery(lines_df, output_dir, label)
        for label in ("monday", "monday", "friday")
    ]
    assert [sorted(rows(df.select("line_no"))) for df in added_dfs] == [
        [(2,), (5,)]
    ] * 2 + [[]]
    archive_df = deliveries.response_archive(spark, output_dir).read()
    assert_rows(archive_df.select("submitted"), [("today",), ("tomorrow",)])
    quarantine_df = deliveries.rejected_lines_table(spark, output_dir).read()
    assert_rows(quarantine_df, [(1, 4, '"broken', "broken quoting")])


def test_refresh_wave_statistics_is_idempotent(spark, awkward_data, tmp_path):
    first_result = rows(
        waves.refresh_wave_statistics(spark, awkward_data, str(tmp_path))
    )
    assert_rows(
        waves.refresh_wave_statistics(spark, awkward_data, str(tmp_path)), first_result
    )


def test_new_wave_is_merged_without_rereading_earlier_responses(spark, tmp_path):
    initial_dir = write_data_dir(
        tmp_path / "first",
        coded_responses=[make_coded_response()],
        responses=[make_response()],
    )
    waves.refresh_wave_statistics(spark, initial_dir, f"{tmp_path}/summary")
    new_wave = [
        make_response(treatment="Yes"),
        make_response(treatment="Yes", gender="Male"),
    ]
    for name, responses in [("third", new_wave), ("again", new_wave[::-1] * 2)]:
        table(spark, "responses", responses).write.parquet(
            f"{tmp_path}/{name}/responses.parquet"
        )
        stats_df = waves.refresh_wave_statistics(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/summary"
        )
        expected = ("Aland", "treatment", 4, 0.5, 3**-0.5, 3**-0.5 / 2)
        assert_rows(stats_df.filter("outcome = 'treatment'"), [expected])


def test_reruns_do_not_duplicate_quarantined_lines(spark, awkward_data, tmp_path):
    run_counts = []
    for _ in range(3):
        added_count = deliveries.append_new_exports(
            spark, awkward_data, str(tmp_path)
        ).count()
        run_counts.append(
            (
                added_count,
                deliveries.rejected_lines_table(spark, str(tmp_path)).read().count(),
            )
        )
    assert min(run_counts[0]) > 0 and run_counts[1:] == [(0, run_counts[0][1])] * 2


def test_publish_overwrites_only_month_partitions_in_input(
    spark, awkward_data, tmp_path
):
    output_dir = str(tmp_path / "by_month")
    partition_stats = rows(waves.publish_coded_table(spark, awkward_data, output_dir))
    published_df = read_by_month(spark, output_dir, CODED_SCHEMA).drop(
        *PARTITION_COLUMNS
    )
    assert_rows(published_df, rows(read_table(spark, awkward_data, "coded_responses")))

    end_of_may = datetime(2020, 5, 31, 23, 59)
    reload_dir = write_data_dir(
        tmp_path / "reload", coded_responses=[make_coded_response(submitted=end_of_may)]
    )
    expected = [row for row in partition_stats if row[:2] != (2020, 5)] + [
        (2020, 5, 1, end_of_may, end_of_may)
    ]
    assert_rows(waves.publish_coded_table(spark, reload_dir, output_dir), expected)


def test_validation_splits_input_and_preserves_previous_runs(
    spark, awkward_data, tmp_path
):
    for _ in range(2):
        quarantined_count = validate_responses(
            spark, awkward_data, str(tmp_path)
        ).count()
    input_count = read_table(spark, awkward_data, "responses").count()
    accepted_count = spark.read.parquet(
        f"{tmp_path}/run-0001/responses/verdict=accepted"
    ).count()
    report = json.loads((tmp_path / "run-0002/validation.json").read_text())
    assert report == {
        "input": input_count,
        "accepted": accepted_count,
        "quarantined": quarantined_count,
    }
    assert accepted_count + quarantined_count == input_count


def test_validation_uses_concurrent_writers_to_avoid_sort(spark, tmp_path, writes):
    responses = [
        make_response(country=None),
        make_response(country=None, gender="odd"),
    ] * 2
    quarantine_df = validate_responses(
        spark, write_data_dir(tmp_path, responses=responses)
    )
    assert_rows(quarantine_df.select("faults"), [("gender",)] * 2)
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    assert [int(write.settings.get(max_writers_key, 0)) > 2 for write in writes] == [
        True
    ]
    assert spark.conf.get(max_writers_key, None) is None


def test_append_new_exports_shuffles_answers_only_in_packed_form(
    spark, tmp_path, settings, writes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    existing_rows = [
        make_response(),
        make_response(gender="odd"),
        make_response(gender=""),
    ]
    new_rows = [
        make_response(gender="other"),
        make_response(treatment="odd"),
        make_response(gender="Male"),
    ]
    csv_lines = [
        ",".join(row[name] for name in CSV_HEADERS)
        for row in [CSV_HEADERS, *existing_rows, *new_rows]
    ]
    records = [
        {"file_id": 1, "line_no": n, "line_text": text}
        for n, text in enumerate(csv_lines, 1)
    ]
    data_dir = write_data_dir(tmp_path, responses=existing_rows, export_lines=records)
    expected = [
        (1, n, *(row[name] for name in CSV_HEADERS))
        for n, row in enumerate(new_rows, 5)
    ]
    assert_rows(deliveries.append_new_exports(spark, data_dir), expected)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)", "".join(write.plan for write in writes)
    )
    assert shuffle_inputs and not any(
        "days_indoors" in columns for columns in shuffle_inputs
    )
