"""SparkSession helpers. Library functions never create a session themselves."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(master: str | None = None) -> SparkSession:
    """Get or create the CLI session. Resources and storage are configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("crosstally").config(
        "spark.ui.enabled", "false"
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for Spark config keys that are not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def wide_codegen_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit codegen method size for actions that rewrite every column of a wide table.

    Whole-stage codegen fuses a stage into one method, which the JVM will not JIT-compile if it
    exceeds 8,000 bytes. In this context, such a stage runs as several compiled methods instead.
    """
    return session_defaults(spark, {"spark.sql.codegen.hugeMethodLimit": "8000"})


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle.

    The actions inherit the caller's job group, scheduler pool and scratch scope. Results are
    returned in input order, and the first failure is raised after all actions have finished.
    """
    thread_targets = map(inheritable_thread_target(spark), actions)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]
