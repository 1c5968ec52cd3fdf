"""Detect an export's timestamp formats and measure the impact of parsing only the default."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    month,
    regexp_replace,
    struct,
    when,
)

from crosstally.plans.preparation.stages import read_distinct_responses
from crosstally.runtime.workspace import constant_table

logger = logging.getLogger(__name__)

DEFAULT_FORMAT_NAME = "month first"

_YEAR = r"((?!0000)\d{4})"
_SHORT = r"(\d\d?)"
_CLOCK = r"(\d\d?:\d\d)"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"

# Formats in priority order, as (name, regex, replacement that puts the fields in ISO order).
FORMATS = (
    (DEFAULT_FORMAT_NAME, f"{_SHORT}/{_SHORT}/{_YEAR} {_CLOCK}", "$3-$1-$2 $4"),
    ("day first", f"{_SHORT}/{_SHORT}/{_YEAR} {_CLOCK}", "$3-$2-$1 $4"),
    ("dotted", rf"{_SHORT}\.{_SHORT}\.{_YEAR} {_CLOCK}", "$3-$2-$1 $4"),
    ("iso", rf"{_ISO_DATE}[T ]\d\d:\d\d(?::\d\d)?", "$0"),
    ("date only", f"{_SHORT}/{_SHORT}/{_YEAR}", "$3-$1-$2"),
    ("date only", _ISO_DATE, "$0"),
)


def detect_time(text: Column) -> Column:
    """Return a ``(time_format, time)`` struct for the first format that parses ``text``."""
    detected = when(text.isNull(), _parsed_time_struct("missing", lit(None)))
    for name, pattern, replacement in FORMATS:
        anchored_pattern = rf"\A{pattern}\z"
        timestamp = regexp_replace(text, anchored_pattern, replacement).try_cast(
            "timestamp_ntz"
        )
        detected = detected.when(
            text.rlike(anchored_pattern) & timestamp.isNotNull(),
            _parsed_time_struct(name, timestamp),
        )
    return detected.otherwise(_parsed_time_struct("unknown", lit(None)))


def detect_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses per timestamp format, and how many the study misclassifies as Winter."""
    parsed_fields = inline(array(detect_time(col("submitted"))))
    is_misclassified = (col("time_format") != DEFAULT_FORMAT_NAME) & month(
        "time"
    ).between(3, 11)
    format_stats_df = (
        read_distinct_responses(spark, data_dir)
        .select(parsed_fields)
        .groupBy("time_format")
        .agg(
            count("*").alias("n"),
            F.min("time").alias("first_submitted"),
            F.max("time").alias("last_submitted"),
            count_if(is_misclassified).alias("misfiled"),
        )
    )
    stats_by_format = {
        row["time_format"]: tuple(row.values())
        for row in format_stats_df.toArrow().to_pylist()
    }
    if stats_by_format and DEFAULT_FORMAT_NAME not in stats_by_format:
        logger.warning(
            "No time is readable. The formats found are: %s",
            ", ".join(sorted(stats_by_format)),
        )
    format_names = [
        *dict.fromkeys(name for name, _, _ in FORMATS),
        "unknown",
        "missing",
    ]
    rows = [
        stats_by_format.get(name, (name, 0, None, None, 0)) for name in format_names
    ]
    return constant_table(spark, rows, format_stats_df.schema)


def _parsed_time_struct(format_name: str, timestamp: Column) -> Column:
    return struct(
        lit(format_name).alias("time_format"),
        timestamp.cast("timestamp_ntz").alias("time"),
    )
