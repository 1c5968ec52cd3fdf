"""Monitor missing and off-scale answers by received date to detect a faulty form while it is live."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_if, to_date, when
from pyspark.sql.streaming import StreamingQuery

from crosstally.functions.numbers import percentage
from crosstally.functions.recoding import is_one_of, value_at, null_if_in
from crosstally.operators.duplicates import deduplicate_stream
from crosstally.questionnaire import MISSING_MARKERS, QUESTIONS, SCALES
from crosstally.sources.stored_tables import TotalsTable
from crosstally.streaming.feed import run_available_now, start_job

_KEYS = ("received_date", "question")
_SCHEMA = (
    "received_date date, question string, "
    "messages bigint, missing_count bigint, off_scale_count bigint"
)

_VALID, _MISSING, _OFF_SCALE = "v", "m", "o"


def start_quality_monitor(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that counts missing and off-scale answers in deduplicated messages.

    Each message is encoded as one status character per question to reduce shuffle and state size.
    """
    counts_table = _counts(feed.sparkSession, output_dir)

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        daily_counts_df = (
            batch_df.selectExpr(
                "received_date", "posexplode(split(grades, '')) AS (place, grade)"
            )
            .groupBy("received_date", "place")
            .agg(
                count("grade").alias("messages"),
                count_if(col("grade") == _MISSING).alias("missing_count"),
                count_if(col("grade") == _OFF_SCALE).alias("off_scale_count"),
            )
            .withColumn("question", value_at(col("place"), QUESTIONS))
        )
        counts_table.add(daily_counts_df.drop("place"), batch_label)

    classified_df = feed.filter("NOT withdrawn").select(
        "message_id",
        to_date("received_at").alias("received_date"),
        concat(*map(_classify_answer, QUESTIONS)).alias("grades"),
    )
    return start_job(
        deduplicate_stream(classified_df).unpack(), apply_batch, output_dir, interval
    )


def answer_quality(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return message, missing and off-scale counts and off-scale percentage by date and question."""
    counts_df = _counts(spark, output_dir).read()
    return counts_df.withColumn(
        "off_scale_pct", percentage("off_scale_count", "messages")
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the available feed and return data quality metrics by received date and question."""
    return answer_quality(
        spark, run_available_now(spark, data_dir, start_quality_monitor, output_dir)
    )


def _counts(spark: SparkSession, output_dir: str) -> TotalsTable:
    return TotalsTable(spark, f"{output_dir}/counts", _SCHEMA, _KEYS)


def _classify_answer(question: str) -> Column:
    return (
        when(is_one_of(question, SCALES[question]), _VALID)
        .when(null_if_in(question, MISSING_MARKERS).isNull(), _MISSING)
        .otherwise(_OFF_SCALE)
    )
