"""Read and write Parquet tables partitioned by calendar month to allow partition pruning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, month, spark_partition_id, year

from crosstally.operators.lookups import lookup_join
from crosstally.runtime.workspace import materialize

PARTITION_COLUMNS = ("year_number", "month_number")


def write_by_month(df: DataFrame, path: str, time_column: str) -> None:
    """Overwrite only the monthly partitions present in ``df``. Null timestamps share a partition.

    Each month gets writer tasks in proportion to its size, so a small month produces one file and
    a large one is split. Size is measured in rows, because highly duplicated data compresses well
    and looks small to Spark.
    """
    dated_df = df.withColumns(
        dict(zip(PARTITION_COLUMNS, [year(time_column), month(time_column)]))
    )
    month_counts = materialize(
        dated_df.groupBy(*PARTITION_COLUMNS).count(), "month-sizes"
    )
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_writers = ceil(
        col("count") / month_counts.agg(F.sum("count")).scalar() * num_tasks
    )
    (
        lookup_join(
            dated_df,
            month_counts.select(*PARTITION_COLUMNS, num_writers.alias("_writers")),
            PARTITION_COLUMNS,
        )
        .withColumn("_writer", spark_partition_id() % col("_writers"))
        .hint("rebalance", *PARTITION_COLUMNS, "_writer")
        .drop("_writer", "_writers")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_by_month(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the table with ``year_number`` and ``month_number``, which allow partition pruning."""
    partition_schema = ", ".join(f"{name} int" for name in PARTITION_COLUMNS)
    return spark.read.schema(f"{schema}, {partition_schema}").parquet(path)
