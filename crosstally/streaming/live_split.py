"""Streaming treatment distribution by country, accounting for revised and withdrawn responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.streaming import StreamingQuery

from crosstally.functions.numbers import percentage
from crosstally.functions.recoding import null_if_in
from crosstally.operators.revisions import filter_newer_versions
from crosstally.plans.preparation.stages import is_yes
from crosstally.questionnaire import MESSAGE_PRECEDENCE, MISSING_MARKERS
from crosstally.sources.stored_tables import (
    KeyedTable,
    TotalsTable,
    range_partition_expr,
)
from crosstally.streaming.feed import run_available_now, start_job

_VOTE = "struct<country: string, treated: boolean>"
_VOTES_SCHEMA = f"response_id bigint, revision int, message_id bigint, vote {_VOTE}, replaced {_VOTE}"
_COUNTS_SCHEMA = "country string, no_count bigint, yes_count bigint"


def start_live_split(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that tracks each response's latest vote and updates the counts incrementally.

    A vote is a response's country and treatment answer. Each micro-batch first upserts its new votes
    along with the ones they replace, then derives the count deltas from the stored rows, so a
    failure between the two writes loses no updates.
    """
    spark = feed.sparkSession
    path = f"{output_dir}/votes"
    partition_expr = range_partition_expr("response_id")
    votes_table = KeyedTable(
        spark, path, _VOTES_SCHEMA, ["response_id"], partition=partition_expr
    )
    counts_table = _counts(spark, output_dir)

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        current_df = votes_table.read(near=batch_df).drop("replaced")
        updates_df = filter_newer_versions(
            batch_df, current_df, ["response_id"], MESSAGE_PRECEDENCE
        )
        votes_table.upsert(
            updates_df.select(*batch_df.columns, expr("previous.vote AS replaced")),
            batch_label,
        )
        counts_table.add(
            _compute_count_deltas(votes_table.read_batch(batch_label)), batch_label
        )

    messages_df = feed.select("response_id", *MESSAGE_PRECEDENCE, _vote().alias("vote"))
    return start_job(messages_df, apply_batch, output_dir, interval)


def live_treatment_distribution(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return treatment counts and percentages for each country with an active response."""
    total = col("no_count") + col("yes_count")
    return (
        _counts(spark, output_dir)
        .read()
        .filter(total > 0)
        .withColumns(
            {
                f"{answer}_pct": percentage(f"{answer}_count", total)
                for answer in ("no", "yes")
            }
        )
    )


def stream_treatment_by_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the available feed and return the final treatment distribution by country."""
    return live_treatment_distribution(
        spark, run_available_now(spark, data_dir, start_live_split, output_dir)
    )


def _counts(spark: SparkSession, output_dir: str) -> TotalsTable:
    return TotalsTable(spark, f"{output_dir}/counts", _COUNTS_SCHEMA, ["country"])


def _vote() -> Column:
    """Return a message's (country, treated) struct, or null if withdrawn or either field is null."""
    country = null_if_in("country", MISSING_MARKERS)
    treated = is_yes("treatment")
    is_countable = ~col("withdrawn") & country.isNotNull() & treated.isNotNull()
    return when(
        is_countable, struct(country.alias("country"), treated.alias("treated"))
    )


def _compute_count_deltas(changed_votes_df: DataFrame) -> DataFrame:
    return (
        changed_votes_df.selectExpr("stack(2, vote, 1, replaced, -1) AS (vote, step)")
        .filter("vote IS NOT NULL")
        .groupBy("vote.country")
        .agg(
            expr("sum(IF(vote.treated, 0, step)) AS no_count"),
            expr("sum(IF(vote.treated, step, 0)) AS yes_count"),
        )
    )
