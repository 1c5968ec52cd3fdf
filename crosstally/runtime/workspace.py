"""Intermediate tables that survive executor loss, kept on shared storage or in the query plan."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosstally.runtime.filesystem import make_temporary_folder
from crosstally.runtime.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Falls back to a temporary directory only in local mode, where all tasks share a filesystem.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crosstally-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the checkpoint directory and return its path.

    It is deleted when the enclosing scratch scope exits, or on application exit if there is none.
    """
    scratch_dir = (
        f"{get_checkpoint_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    )
    cleanup = make_temporary_folder(spark, scratch_dir)
    if stack := _cleanup_stack.get():
        stack.callback(cleanup)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[ExitStack]:
    """Track scratch directories and tables created in this context and delete them on exit.

    DataFrames built in the context may depend on them, so save or collect those before it exits.
    """
    with ExitStack() as stack:
        token = _cleanup_stack.set(stack)
        try:
            yield stack
        finally:
            _cleanup_stack.reset(token)


@contextmanager
def short_lived(
    build: Callable[..., DataFrame], *arguments: object
) -> Iterator[DataFrame]:
    """Yield the DataFrame returned by ``build`` and delete its scratch tables on exit.

    Tables created in the body of the ``with`` block are not deleted.
    """
    with scratch_scope() as scope:
        df = build(*arguments)
        deferred_cleanup = scope.pop_all()
    with deferred_cleanup:
        yield df


def materialize(df: DataFrame, label: str, **options: str | int) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates lineage like a checkpoint and allows column pruning in downstream reads.
    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of configuration or fitted values, embedded in the query plan.

    Using Arrow gives the optimizer exact size statistics and avoids starting Python workers.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
