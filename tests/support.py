"""Test data builders and assertion helpers."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from itertools import count
from pathlib import Path
from types import ModuleType
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosstally.questionnaire import (
    CODED_SCHEMA,
    CODES,
    FEED_SCHEMA,
    MISSING_MARKERS,
    RAW_SCHEMA,
    SCALES,
)

SCHEMAS = {
    "responses": RAW_SCHEMA,
    "coded_responses": CODED_SCHEMA,
    "response_feed": FEED_SCHEMA,
    "export_lines": "file_id bigint, line_no bigint, line_text string",
    "codebook": "question string, answer string, code int, display_label string, display_order int",
    "countries": "country string, world_region string",
    "spelling_fixes": "column_name string, old_text string, new_text string",
    "population_margins": "column_name string, category string, people bigint",
}


# All test responses are synthetic and do not describe real people.
def make_response(**overrides) -> dict:
    """Build a raw response that defaults to the first answer of every scale."""
    answers = {question: next(iter(scale)) for question, scale in SCALES.items()}
    metadata = {"submitted": "8/7/2023 1:29", "country": "Aland", "occupation": "Baker"}
    return answers | metadata | overrides


def make_coded_response(**overrides) -> dict:
    """Build an encoded response that defaults to the first code of every scale."""
    answers = {question: codes[0] for question, codes in CODES.items()}
    date_fields = {
        "submitted": datetime(2020, 8, 7, 1, 29),
        "day_name": "Friday",
        "season": "Summer",
    }
    return (
        answers | date_fields | {"country": "Aland", "occupation": "Baker"} | overrides
    )


def make_message(
    message_id: int, response_id: int, revision: int = 1, **overrides
) -> dict:
    """Build a feed message from :func:`make_response`, received one minute after submission."""
    id_fields = {
        "message_id": message_id,
        "response_id": response_id,
        "revision": revision,
    }
    delivery_fields = {"received_at": datetime(2023, 8, 7, 1, 30), "withdrawn": False}
    return make_response() | id_fields | delivery_fields | overrides


def arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(list(records), schema)


def table(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from records using the named questionnaire table's schema."""
    return spark.createDataFrame(arrow_table(name, records), SCHEMAS[name])


def write_data_dir(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def raw_responses(data_dir: str) -> list[dict]:
    """Load the current survey wave, replacing missing-value markers with ``None``."""
    return [
        {
            name: None if value in MISSING_MARKERS else value
            for name, value in row.items()
        }
        for row in load(data_dir, "responses")
    ]


def distinct_responses(data_dir: str) -> list[dict]:
    return list({tuple(row.values()): row for row in raw_responses(data_dir)}.values())


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure(target: ModuleType | type, name: str, after_calls: int = 0):
    """Return a patch that makes a function raise ``Stopped`` after ``after_calls`` normal calls."""
    original = getattr(target, name)
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise Stopped
        return original(*args, **kwargs)

    return patch.object(target, name, wrapper)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance=1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual_rows = sorted(rows(result), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
        assert rows_match, f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``result`` has the same column names, types and rows as a DuckDB query."""
    actual = result.toArrow()
    expected = pa.table(connection.sql(sql))
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert_rows(actual, rows(expected))


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so rounding error cannot change how rows are paired."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
