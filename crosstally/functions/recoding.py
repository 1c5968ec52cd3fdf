"""Expressions for testing and recoding column values. String matching is always exact."""

from collections.abc import Collection, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, get, ifnull, lit, when

from crosstally.functions.sql_text import Scalar, sql_list, sql_literal, sql_name

# A CASE expression is fastest for small mappings. Larger ones use a map literal, which keeps the
# generated code small enough for the JVM to compile.
_MAX_CASE_BRANCHES = 5


def is_one_of(column: str, values: Collection[Scalar]) -> Column:
    """Return whether the column value is in ``values``, or null for null input."""
    quoted_name = sql_name(column)
    return expr(
        f"{quoted_name} IN ({sql_list(values)})"
        if values
        else f"{quoted_name} != {quoted_name}"
    )


def null_unless_in(column: str, values: Collection[Scalar]) -> Column:
    """Replace column values that are not in ``values`` with null."""
    return when(is_one_of(column, values), expr(sql_name(column)))


def null_if_in(column: str, values: Collection[Scalar]) -> Column:
    """Replace column values that are in ``values`` with null."""
    quoted_name = sql_name(column)
    return expr(
        f"IF({quoted_name} IN ({sql_list(values)}), NULL, {quoted_name})"
        if values
        else quoted_name
    )


def recode(
    column: str, mapping: Mapping[Scalar, Scalar], default: Scalar = None
) -> Column:
    """Recode values using ``mapping``. Unmapped values and nulls become ``default``."""
    quoted_name = sql_name(column)
    default_sql = sql_literal(default)
    if not mapping:
        return expr(default_sql)
    if len(mapping) > _MAX_CASE_BRANCHES and None not in mapping.values():
        entries = sql_list(chain.from_iterable(mapping.items()))
        return expr(
            f"coalesce(try_element_at(map({entries}), {quoted_name}), {default_sql})"
        )
    branches = (
        f"WHEN {sql_literal(old)} THEN {sql_literal(new)}"
        for old, new in mapping.items()
    )
    return expr(f"CASE {quoted_name} {' '.join(branches)} ELSE {default_sql} END")


def position_in(
    column: str, values: Sequence[Scalar], default: int | None = None
) -> Column:
    """Return the zero-based index of the column value in ``values``, or ``default`` if absent."""
    return recode(column, {value: index for index, value in enumerate(values)}, default)


def value_at(index: Column, values: Sequence[Scalar]) -> Column:
    """Return the element of ``values`` at a zero-based index, or null if out of bounds."""
    return get(expr(f"array({sql_list(values)})"), index)


def interaction_label(*parts: Column, separator: str = " & ") -> Column:
    """Concatenate answers into a single label, such as ``No Interest & Family History``."""
    return concat_ws(separator, *parts)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, in input order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def count_true(conditions: Sequence[Column]) -> Column:
    """Count the true conditions in each row, treating null as false."""
    false = lit(False)
    return sum(
        (ifnull(condition, false).cast("int") for condition in conditions), lit(0)
    )
