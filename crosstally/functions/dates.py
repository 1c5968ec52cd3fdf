"""Parse submission timestamps and derive calendar fields.

Timestamps are wall-clock values (``timestamp_ntz``), so results are independent of the session time
zone and the JVM locale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    floor,
    isnotnull,
    lit,
    raise_error,
    regexp_like,
    to_timestamp_ntz,
    weekday,
    when,
)

from crosstally.functions.recoding import value_at
from crosstally.functions.sql_text import sql_name

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Northern Hemisphere meteorological seasons, three months each, starting in March.
SEASONS = ("Spring", "Summer", "Autumn", "Winter")

# The survey form's timestamp format, e.g. 8/7/2023 1:29. Year 0 is not a valid calendar year.
_FORM_TIMESTAMP_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d\z"


def try_parse_form_timestamp(column: str) -> Column:
    """Parse ``month/day/year hour:minute``, returning null for malformed input or invalid dates."""
    quoted_name = sql_name(column)
    year = f"left(substring_index({quoted_name}, '/', -1), 4)"
    month_and_day = f"replace(substring_index({quoted_name}, '/', 2), '/', '-')"
    iso_sql = f"concat({year}, '-', {month_and_day}, ' ', substring_index({quoted_name}, ' ', -1))"
    matches_format = regexp_like(quoted_name, lit(_FORM_TIMESTAMP_PATTERN))
    return when(matches_format, expr(f"try_cast({iso_sql} AS TIMESTAMP_NTZ)"))


def parse_timestamp(text: Column | str, pattern: str) -> Column:
    """Parse text with a Spark datetime pattern, failing the job on malformed input."""
    parse_error = raise_error(concat(lit(f"Not a time of the form {pattern}: "), text))
    return coalesce(
        to_timestamp_ntz(text, lit(pattern)), when(isnotnull(text), parse_error)
    )


def day_name(timestamp: Column | str) -> Column:
    """Return the full English weekday name of a date or timestamp."""
    return value_at(weekday(timestamp), WEEKDAYS)


def month_of(timestamp: Column | str) -> Column:
    """Return the month (1-12) of a date or timestamp."""
    return F.month(timestamp)


def month_index(timestamp: Column | str) -> Column:
    """Return a sequential month index for window frames measured in calendar months."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def season(month: Column) -> Column:
    """Map a month number to its season. Unknown months default to Winter, as in the study."""
    season_index = floor((month - 3) / 3).cast("int")
    return coalesce(value_at(season_index, SEASONS), lit("Winter"))
