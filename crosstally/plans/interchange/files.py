"""Read and write the questionnaire's two CSV formats: raw exports and the encoded table."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.questionnaire import CODED_SCHEMA, CSV_HEADERS, MISSING_MARKERS
from crosstally.runtime.filesystem import exists
from crosstally.runtime.workspace import create_scratch_folder
from crosstally.sources.csv_files import read_export_csv, read_typed_csv, write_csv
from crosstally.sources.tables import read_table_balanced, read_table

# CSV is much larger than Parquet, so temporary exports above this row count are compressed.
PLAIN_EXPORT_ROWS = 1_000_000


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw export's 17 string columns. Deduplication handles missing-value markers later."""
    return read_export_csv(spark, path, CSV_HEADERS)


def read_encoded(spark: SparkSession, path: str) -> DataFrame:
    """Read the encoded table with its declared schema, converting missing-value markers to null."""
    return read_typed_csv(spark, path, CODED_SCHEMA, MISSING_MARKERS)


def ensure_csv_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path to a table as CSV with a header, for jobs that require CSV input.

    Uses ``NAME.csv`` in ``data_dir`` if it exists. Otherwise, exports the Parquet table first.
    """
    csv_path = f"{data_dir}/{name}.csv"
    if exists(spark, csv_path):
        return csv_path
    is_large = read_table(spark, data_dir, name).count() > PLAIN_EXPORT_ROWS
    return export_table(spark, data_dir, name, gzip=is_large)


def export_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    path: str | None = None,
    gzip: bool = False,
) -> str:
    """Export a table as CSV and return the path, which defaults to a scratch directory.

    Raw response columns are renamed to match the export headers.
    """
    df = read_table_balanced(spark, data_dir, name)
    if name == "responses":
        df = df.withColumnsRenamed(CSV_HEADERS)
    path = path or create_scratch_folder(spark, name)
    write_csv(df, path, gzip=gzip)
    return path
