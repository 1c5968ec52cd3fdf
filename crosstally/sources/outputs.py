"""Write result tables and run reports."""

import json
import logging
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from crosstally.runtime.filesystem import is_file, list_names, write_text
from crosstally.runtime.session import session_defaults
from crosstally.runtime.workspace import create_scratch_folder

logger = logging.getLogger(__name__)

# Matches the entries that a complete or partial Spark write of one format leaves in a directory.
_WRITER_FILE_PATTERN = (
    r"\.?(part-.*\.{extension}|_SUCCESS)(\.crc)?|_temporary|\.spark-staging-.*"
)
# Without concurrent writers, each task must first sort its rows by the partition column.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def run_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return a new output directory for a job run, so that earlier runs are not overwritten.

    This is the next of ``run-0001``, ``run-0002``, ... in ``output_dir``, or a scratch directory
    if ``output_dir`` is ``None``.
    """
    if output_dir is None:
        return create_scratch_folder(spark, "run")
    matches = (
        re.fullmatch(r"run-(\d+)", name) for name in list_names(spark, output_dir)
    )
    run_dir = (
        f"{output_dir}/run-{1 + max((int(m[1]) for m in matches if m), default=0):04d}"
    )
    logger.info("Writing to %s", run_dir)
    return run_dir


def save_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    with session_defaults(
        df.sparkSession, _CONCURRENT_WRITER_CONF if partition_by else {}
    ):
        df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting previous output, and read it back."""
    safe_overwrite_writer(df, path, "parquet").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def safe_overwrite_writer(df: DataFrame, path: str, extension: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` holds only previous output.

    Unrelated files raise ``FileExistsError``, to prevent data loss from a mistyped path.
    """
    spark = df.sparkSession
    if is_file(spark, path):
        raise FileExistsError(f"{path} is a file, not an earlier output")
    output_pattern = re.compile(_WRITER_FILE_PATTERN.format(extension=extension))
    unexpected = [
        name for name in list_names(spark, path) if not output_pattern.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected[0]}"
        )
    return df.write.mode("overwrite")


def save_report(spark: SparkSession, path: str, metrics: Mapping[str, Any]) -> None:
    """Log a run's metrics and save them as a JSON file alongside its output."""
    report_json = json.dumps(metrics, indent=2, default=str)
    logger.info("%s: %s", path, report_json)
    write_text(spark, path, report_json + "\n")
