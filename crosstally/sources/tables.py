"""Read input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_balanced(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough parallelism for expensive per-row work, such as writing CSV.

    A table with very few input splits is repartitioned by row index, which avoids data skew and is
    deterministic across task retries. A table with enough splits for the cluster is not shuffled.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if not 0 < 2 * num_splits < num_cores:
        return df
    return df.repartition(min(num_cores, 8 * num_splits), "_metadata.row_index")
