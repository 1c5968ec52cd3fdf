"""Growing stress statistics by time spent indoors, over a 7-day window with a 1-day slide."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, window
from pyspark.sql.streaming import StreamingQuery

from crosstally.functions.dates import try_parse_form_timestamp
from crosstally.functions.recoding import null_unless_in, recode
from crosstally.functions.statistics import (
    MOMENT_COLUMNS,
    code_moments,
    statistics_from_moments,
)
from crosstally.operators.duplicates import deduplicate_stream
from crosstally.questionnaire import SCALES
from crosstally.sources.stored_tables import TotalsTable
from crosstally.streaming.feed import run_available_now, start_job

_KEYS = ("submitted_date", "days_indoors")
_SCHEMA = "submitted_date date, days_indoors string, n bigint, code_sum bigint, square_sum bigint"


def start_sliding_stress(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates daily growing stress moments from deduplicated first submissions."""
    moments_table = _daily_moments_table(feed.sparkSession, output_dir)

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        moments_table.add(
            batch_df.groupBy(*_KEYS).agg(*code_moments(col("stress"))), batch_label
        )

    submissions_df = feed.filter("revision = 1 AND NOT withdrawn").select(
        "message_id",
        to_date(try_parse_form_timestamp("submitted")).alias("submitted_date"),
        null_unless_in("days_indoors", SCALES["days_indoors"]).alias("days_indoors"),
        recode("growing_stress", SCALES["growing_stress"]).alias("stress"),
    )
    deduplicated_df = deduplicate_stream(submissions_df.dropna()).unpack()
    return start_job(deduplicated_df, apply_batch, output_dir, interval)


def sliding_stress(
    spark: SparkSession, output_dir: str, window_days: int = 7
) -> DataFrame:
    """Return the mean and standard error by window start date and time spent indoors.

    Windows are rolled up from daily aggregates, so a message is stored once, not once per window.
    """
    day_start = col("submitted_date").cast("timestamp_ntz")
    return (
        _daily_moments_table(spark, output_dir)
        .read()
        .groupBy(window(day_start, f"{window_days} days", "1 day"), "days_indoors")
        .agg(*(F.sum(name).alias(name) for name in MOMENT_COLUMNS))
        .withColumns(
            {"window_start": to_date("window.start"), **statistics_from_moments()}
        )
        .select("window_start", "days_indoors", "n", "mean", "sem")
    )


def stream_sliding_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the available feed and return mean growing stress by 7-day window and time indoors."""
    return sliding_stress(
        spark, run_available_now(spark, data_dir, start_sliding_stress, output_dir)
    )


def _daily_moments_table(spark: SparkSession, output_dir: str) -> TotalsTable:
    return TotalsTable(spark, f"{output_dir}/moments", _SCHEMA, _KEYS)
