"""Maintain the current version of each response as corrections and withdrawals arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.operators.cleaning import nullify_missing_markers
from crosstally.operators.revisions import filter_newer_versions
from crosstally.questionnaire import (
    MESSAGE_PRECEDENCE,
    MISSING_MARKERS,
    RAW_COLUMNS,
    RAW_SCHEMA,
)
from crosstally.runtime.workspace import create_scratch_folder
from crosstally.sources.stored_tables import KeyedTable, range_partition_expr
from crosstally.sources.tables import read_table

_SCHEMA = f"response_id bigint, revision int, message_id bigint, withdrawn boolean, {RAW_SCHEMA}"


def correction_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each response's highest-precedence message, including withdrawals."""
    return KeyedTable(
        spark,
        path,
        _SCHEMA,
        ["response_id"],
        partition=range_partition_expr("response_id"),
    )


def merge_messages(table: KeyedTable, messages_df: DataFrame) -> None:
    """Atomically upsert new and corrected responses and soft-delete withdrawn ones.

    Only messages that supersede the stored ones are written, so replaying a batch is a no-op.
    Deletions are stored as tombstones so that a late-arriving older revision cannot undo them.
    """
    batch_df = messages_df.selectExpr(
        "response_id", *MESSAGE_PRECEDENCE, "withdrawn", *RAW_COLUMNS
    )
    existing_df = table.read(near=batch_df).select("response_id", *MESSAGE_PRECEDENCE)
    changes_df = filter_newer_versions(
        batch_df, existing_df, ["response_id"], MESSAGE_PRECEDENCE
    ).drop("previous")
    table.upsert(
        nullify_missing_markers(changes_df, MISSING_MARKERS), table.next_label("merge")
    )


def current_responses(table: KeyedTable) -> DataFrame:
    """Return the latest revision of each response that has not been withdrawn."""
    return table.read().filter("NOT withdrawn").drop("withdrawn")


def split_by_arrival_time(feed_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into equal arrival-time intervals, using filters that push down to scans."""
    min_time, max_time = feed_df.agg(F.min("received_at"), F.max("received_at")).first()
    if min_time is None:
        return []
    interval = (max_time - min_time) // num_batches + timedelta(microseconds=1)
    start_filters = [
        f"received_at >= TIMESTAMP_NTZ'{min_time + interval * index}'"
        for index in range(num_batches)
    ]
    return [
        feed_df.filter(f"{start_filter} AND NOT {next_start_filter}")
        for start_filter, next_start_filter in zip(
            start_filters, [*start_filters[1:], "false"]
        )
    ]


def merge_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the entire feed in batches, in arrival order, and return the current responses."""
    table = correction_table(
        spark, output_dir or create_scratch_folder(spark, "corrections")
    )
    for batch_df in split_by_arrival_time(
        read_table(spark, data_dir, "response_feed"), batches
    ):
        merge_messages(table, batch_df)
    return current_responses(table)
