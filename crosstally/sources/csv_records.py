"""Assemble CSV records from lines, so that multiple tasks can parse one file in parallel.

Quoted values may contain line breaks, so a line alone does not determine whether it starts a
record. Its final quote state can still be computed for both cases: starting a record and continuing
a value. Only the line numbers of the few lines that open a multiline value, and of the next line
with quotes after each, go through a per-file window. Single-line records are parsed in place.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    lag,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from crosstally.operators.lookups import lookup_join
from crosstally.runtime.workspace import materialize

BAD_QUOTE = "bad quote"
TOO_MANY_FIELDS = "too many fields"

# A field that opens with a quote must close with one; elsewhere quotes are literal characters.
# Possessive quantifiers prevent backtracking, keeping the match linear on very long lines.
_OPEN_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'({_OPEN_QUOTED_FIELD}"|(?!")[^,]*+),'
# In a whole file, a record is a line without quotes, well-formed fields, or one malformed line.
_FIELD_IN_FILE = rf'(?:{_OPEN_QUOTED_FIELD}"|(?!")[^,\n]*+)'
_RECORD = rf'([^"\n]*+|(?:{_FIELD_IN_FILE},)*+{_FIELD_IN_FILE}\r?|[^\n]*+)(?:\n|\z)'

BLOCK_LINES = 100_000


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    terminated = concat(record, lit(","))
    fields = transform(regexp_extract_all(terminated, lit(_FIELD)), _unquote)
    return when(~record.contains('"'), split(record, ",")).when(
        _is_complete_record(record), fields
    )


def split_records(content: Column) -> Column:
    """Split a file into records, keeping empty ones and stripping the BOM and trailing LFs."""
    return regexp_extract_all(content, lit(rf"(?:\A\uFEFF)?+{_RECORD}"))


def ends_in_open_quote(line: Column) -> Column:
    """Check whether a record starting with this line continues on the next line."""
    return line.contains('"') & line.rlike(rf"\A(?:{_FIELD})*+{_OPEN_QUOTED_FIELD}\z")


def assemble_records(lines: DataFrame) -> DataFrame:
    """Combine lines into records with ``file_id``, the starting ``line_no`` and ``line_text``.

    ``lines`` has those columns plus ``ending``, the line terminator to preserve in quoted values.
    A line whose quote is never properly closed becomes its own record, and the next record starts
    on the following line. Empty lines outside quotes are skipped.
    """
    line_mapping = _find_multiline_records(lines).selectExpr(
        "file_id",
        "explode(sequence(line_no, last_line)) AS line_no",
        "line_no AS first_line",
    )
    joined_df = lookup_join(
        lines, materialize(line_mapping, "continued-lines"), ["file_id", "line_no"]
    )
    single_line_df = joined_df.filter("first_line IS NULL AND line_text != ''")
    parts = sort_array(
        collect_list(struct("line_no", expr("line_text || ending AS text")))
    )
    record_text = left(
        array_join(parts.text, ""),
        expr("INT(sum(length(line_text || ending)) - max_by(length(ending), line_no))"),
    )
    multiline_df = (
        joined_df.filter("first_line IS NOT NULL")
        .groupBy("file_id", "first_line")
        .agg(record_text)
    )
    return single_line_df.select("file_id", "line_no", "line_text").union(multiline_df)


def record_error(field_count: Column, expected_count: Column | int) -> Column:
    """Return a record's parse error, or null if valid. A null field count means bad quoting."""
    field_count_error = when(field_count > expected_count, TOO_MANY_FIELDS)
    return when(field_count.isNull(), BAD_QUOTE).otherwise(field_count_error)


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the starting ``line_no`` and the ``last_line`` of every multiline record."""
    line = col("line_text")
    continuation = concat(lit('"'), line)
    boundaries = lines.filter(line.contains('"')).select(
        "file_id",
        "line_no",
        ends_in_open_quote(line).alias("opens"),
        when(
            ~ends_in_open_quote(continuation), _is_complete_record(continuation)
        ).alias("closes"),
    )
    block_window = Window.partitionBy(
        "file_id", expr(f"line_no div {BLOCK_LINES}")
    ).orderBy("line_no")
    boundaries = (
        boundaries.filter("opens OR closes IS NOT NULL")
        .withColumn("follows_opening", lag("opens", 1, True).over(block_window))
        .filter("opens OR follows_opening")
    )

    # Most candidate boundaries determine whether a record is open. One that could either end or
    # start a record toggles the state instead, so count toggles since the last unambiguous one.
    file_window = Window.partitionBy("file_id").orderBy("line_no")
    lookahead_window = file_window.orderBy(desc("line_no")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_end = expr(
        "last(IF(closes IS NULL, NULL, struct(line_no, closes)), true)"
    ).over(lookahead_window)
    last_known_state = expr(
        "last(IF(flips, NULL, INT(may_start) + flipped), true)"
    ).over(file_window)
    return (
        boundaries.withColumn("end", next_end)
        .withColumn("may_start", expr("opens AND end.closes <=> true"))
        .withColumn("flips", expr("may_start AND closes IS NOT NULL"))
        .withColumn("flipped", count_if("flips").over(file_window))
        .withColumn(
            "goes_on", (coalesce(last_known_state, lit(0)) + col("flipped")) % 2 == 1
        )
        .withColumn("went_on", lag("goes_on", 1, False).over(file_window))
        .filter("goes_on AND NOT went_on")
        .select("file_id", "line_no", col("end.line_no").alias("last_line"))
    )


def _is_complete_record(record: Column) -> Column:
    return concat(record, lit(",")).rlike(rf"\A(?:{_FIELD})*+\z")


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
