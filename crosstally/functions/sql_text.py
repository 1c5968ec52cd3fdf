"""Quoting helpers for SQL expressions generated from lookup values.

Applying a response scale or marker list to every column of a wide table takes thousands of JVM
calls with ``Column`` objects, but only one call per column with SQL strings.
"""

import re
from collections.abc import Iterable

Scalar = str | int | float | bool | None

_SAFE_LITERAL_PATTERN = re.compile(r"[\w #%&(),./:<>-]*", re.ASCII)


def sql_name(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: Scalar) -> str:
    """Return a SQL literal that evaluates to exactly ``value``.

    Strings with special characters are hex-encoded to bypass the parser's configurable escape
    rules and ``${...}`` substitution.
    """
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"DOUBLE('{value}')"
    if not isinstance(value, str):
        raise TypeError(f"Expected text, a number, a boolean or None, got {value!r}")
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"STRING(X'{value.encode().hex()}')"


def sql_list(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(sql_literal, values))


def sql_array(expressions: Iterable[str]) -> str:
    """Wrap SQL expression strings in ``array(...)`` without quoting them."""
    return f"array({', '.join(expressions)})"
