"""Clean and encode responses as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from crosstally.operators.duplicates import deduplicate_stream
from crosstally.operators.profiling import column_modes
from crosstally.plans.preparation.stages import (
    IMPUTED_QUESTION,
    UNIMPUTED_SCALES,
    read_distinct_responses,
    encode,
)
from crosstally.questionnaire import CODED_SCHEMA, MISSING_MARKERS, RAW_COLUMNS, SCALES
from crosstally.sources.stored_tables import StoredTable
from crosstally.streaming.feed import run_available_now, start_job


def encoded_responses_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table to which the job appends encoded responses."""
    return StoredTable(spark, f"{output_dir}/encoded", CODED_SCHEMA)


def start_encoding(
    feed: DataFrame, output_dir: str, fill: str | None, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate, encode and append responses, imputing missing self-employment with ``fill``."""
    responses = feed.filter("NOT withdrawn").select(*RAW_COLUMNS)
    deduped_df = deduplicate_stream(responses, SCALES, MISSING_MARKERS).unpack(
        UNIMPUTED_SCALES
    )
    imputed_df = deduped_df.withColumn(
        IMPUTED_QUESTION, coalesce(IMPUTED_QUESTION, lit(fill))
    )
    table = encoded_responses_table(feed.sparkSession, output_dir)
    return start_job(encode(imputed_df), table.append, output_dir, interval)


def stream_preprocess(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the feed's distinct responses, imputed with the current wave's mode and encoded."""
    (mode,) = column_modes(
        read_distinct_responses(spark, data_dir), [IMPUTED_QUESTION]
    ).first()
    output_dir = run_available_now(
        spark, data_dir, partial(start_encoding, fill=mode), output_dir
    )
    return encoded_responses_table(spark, output_dir).read()
