"""Test that results stay complete when shuffle output is lost partway through a read."""

import pytest
from pyspark.sql.functions import spark_partition_id

from crosstally.catalog import QUERIES
from tests.support import assert_rows


@pytest.mark.parametrize(
    "name",
    ["impute_modes", "impute_mode_by_group", "read_raw_csv", "stratified_sample"],
)
def test_recomputed_partitions_are_consistent_after_shuffle_loss(
    spark, small_data, settings, nothing_is_small, name
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    spark_env = spark.sparkContext._jsc.sc().env()
    result_df = QUERIES[name](spark, small_data)
    collected_rows, seen_partitions = [], set()
    for *row, partition_id in result_df.select(
        "*", spark_partition_id()
    ).toLocalIterator():
        collected_rows.append(row)
        if partition_id not in seen_partitions:
            seen_partitions.add(partition_id)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert len(seen_partitions) > 1
    assert_rows(result_df, collected_rows)
