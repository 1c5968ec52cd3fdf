"""Tests that streaming results are independent of message order, batching and restarts."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from crosstally.catalog import QUERIES, load_equivalent_sql
from crosstally.sources import stored_tables
from crosstally.streaming import daily_treatment, live_split, quality
from crosstally.streaming.feed import read_feed
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    make_message,
    inject_failure,
)


def write_feed_file(feed_dir, name, messages):
    feed_dir.mkdir(exist_ok=True)
    temp_path = feed_dir / f".{name}"
    pq.write_table(arrow_table("response_feed", messages), temp_path)
    temp_path.rename(feed_dir / f"{name}.parquet")


@pytest.mark.parametrize(
    ("name", "writes_before_the_stop"),
    [
        ("stream_preprocess", 0),
        ("stream_sliding_outcomes", 0),
        ("stream_quality_monitor", 0),
        ("stream_daily_treatment", 1),
        ("stream_treatment_by_country", 1),
    ],
)
def test_result_matches_sql_after_out_of_order_batches_and_restart(
    spark, awkward_data, tmp_path, name, writes_before_the_stop
):
    messages = pq.read_table(f"{awkward_data}/response_feed.parquet").to_pylist()
    random.Random(3).shuffle(messages)
    (tmp_path / "responses.parquet").symlink_to(f"{awkward_data}/responses.parquet")
    feed_dir = tmp_path / "response_feed.parquet"

    def run_query():
        return QUERIES[name](spark, str(tmp_path), str(tmp_path / "output"))

    write_feed_file(feed_dir, "first", messages[:150])
    run_query()
    write_feed_file(feed_dir, "second", messages[100:250])
    with inject_failure(stored_tables, "write_text", writes_before_the_stop):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_query()
    write_feed_file(feed_dir, "third", messages[200:] + messages[:20])
    assert_matches_sql(
        run_query(), connect_duckdb(awkward_data), load_equivalent_sql(QUERIES[name])
    )


def test_replay_of_fully_written_batch_updates_state_store(
    spark, tmp_path, monkeypatch
):
    feed_dir = tmp_path / "response_feed.parquet"
    output_dir = str(tmp_path / "output")
    on_time = make_message(1, 1, treatment="Yes")
    late = make_message(2, 2, submitted="7/1/2023 0:00")
    write_feed_file(feed_dir, "first", [on_time, late])
    original_add = stored_tables.TotalsTable.add

    def add_then_fail(*args):
        original_add(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(stored_tables.TotalsTable, "add", add_then_fail)
        daily_treatment.stream_daily_treatment(spark, str(tmp_path), output_dir)
    write_feed_file(feed_dir, "second", [late, on_time])
    counts_df = daily_treatment.stream_daily_treatment(spark, str(tmp_path), output_dir)
    assert_rows(
        counts_df.select("n", "late_count", "yes_pct"), [(1, 0, 100.0), (0, 1, None)]
    )
    assert_rows(
        daily_treatment.late_messages_table(spark, output_dir)
        .read()
        .select("message_id"),
        [(2,)],
    )


def test_running_query_retracts_corrected_and_withdrawn_responses(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "output")
    write_feed_file(
        feed_dir, "first", [make_message(1, 1, treatment="Yes"), make_message(2, 2)]
    )
    original_conf = spark.conf.getAll
    query = live_split.start_live_split(
        read_feed(spark, str(feed_dir)), output_dir, "100 milliseconds"
    )
    try:
        assert spark.conf.getAll == original_conf
        query.processAllAvailable()
        assert_rows(
            live_split.live_treatment_distribution(spark, output_dir),
            [("Aland", 1, 1, 50.0, 50.0)],
        )
        changes = [
            make_message(3, 1, 2, country="Borea"),
            make_message(4, 2, 2, withdrawn=True),
        ]
        write_feed_file(feed_dir, "second", changes)
        query.processAllAvailable()
        assert_rows(
            live_split.live_treatment_distribution(spark, output_dir),
            [("Borea", 1, 0, 100.0, 0.0)],
        )
    finally:
        query.stop()


def test_quality_monitor_counts_each_message_once_regardless_of_lateness(
    spark, tmp_path
):
    feed_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "output")
    old, recent = (
        make_message(year, year, received_at=datetime(year, 1, 1))
        for year in (2014, 2024)
    )
    for name, messages in [("first", [recent]), ("second", [recent, old])]:
        write_feed_file(feed_dir, name, messages)
        quality.start_quality_monitor(
            read_feed(spark, str(feed_dir)), output_dir
        ).awaitTermination()
    counts_df = quality.answer_quality(spark, output_dir).filter("question = 'gender'")
    assert_rows(
        counts_df.selectExpr("year(received_date)", "messages"), [(2014, 1), (2024, 1)]
    )
