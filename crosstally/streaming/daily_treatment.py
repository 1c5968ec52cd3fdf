"""Aggregate first submissions by day and country, routing late messages to a side output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, to_date, when
from pyspark.sql.streaming import StreamingQuery

from crosstally.functions.dates import try_parse_form_timestamp
from crosstally.functions.numbers import percentage
from crosstally.functions.recoding import null_if_in
from crosstally.operators.cleaning import drop_null_keys
from crosstally.operators.duplicates import deduplicate_stream
from crosstally.plans.preparation.stages import is_yes
from crosstally.questionnaire import MISSING_MARKERS
from crosstally.sources.stored_tables import StoredTable, TotalsTable
from crosstally.streaming.feed import run_available_now, start_job

# A message is late if it is received more than this many hours after the form was submitted.
LATE_AFTER_HOURS = 168

_KEYS = ("submitted_date", "country")
_COUNTS_SCHEMA = (
    "submitted_date date, country string, "
    "n bigint, late_count bigint, answered bigint, treated bigint"
)
_LATE_SCHEMA = (
    "message_id bigint, response_id bigint, received_at timestamp_ntz, "
    "submitted timestamp_ntz, country string, treated boolean"
)


def late_messages_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the side output table of late messages excluded from the treatment rate."""
    return StoredTable(spark, f"{output_dir}/late", _LATE_SCHEMA)


def start_daily_treatment(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that deduplicates and counts first submissions.

    Lateness is computed from each message's submitted and received timestamps. A watermark would
    make it depend on arrival order.
    """
    spark = feed.sparkSession
    counts_table = _counts(spark, output_dir)
    late_table = late_messages_table(spark, output_dir)
    is_late = expr(f"received_at > submitted + INTERVAL {LATE_AFTER_HOURS} HOURS")
    treated_on_time = when(~is_late, col("treated"))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        late_table.append(batch_df.filter(is_late), label)
        counts_df = batch_df.groupBy(
            to_date("submitted").alias("submitted_date"), "country"
        ).agg(
            count_if(~is_late).alias("n"),
            count_if(is_late).alias("late_count"),
            count(treated_on_time).alias("answered"),
            count_if(treated_on_time).alias("treated"),
        )
        counts_table.add(counts_df, label)

    submissions = feed.filter("revision = 1 AND NOT withdrawn").select(
        "message_id",
        "response_id",
        "received_at",
        try_parse_form_timestamp("submitted").alias("submitted"),
        null_if_in("country", MISSING_MARKERS).alias("country"),
        is_yes("treatment").alias("treated"),
    )
    deduped_df = deduplicate_stream(
        drop_null_keys(submissions, ["submitted", "country"])
    ).unpack()
    return start_job(deduped_df, process_batch, output_dir, interval)


def daily_treatment(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return on-time and late counts and the on-time treatment rate by day and country."""
    return (
        _counts(spark, output_dir)
        .read()
        .select(
            *_KEYS,
            "n",
            "late_count",
            percentage("treated", "answered").alias("yes_pct"),
        )
    )


def stream_daily_treatment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the feed's first-submission counts and treatment rate by submit date and country."""
    return daily_treatment(
        spark, run_available_now(spark, data_dir, start_daily_treatment, output_dir)
    )


def _counts(spark: SparkSession, output_dir: str) -> TotalsTable:
    return TotalsTable(spark, f"{output_dir}/counts", _COUNTS_SCHEMA, _KEYS)
