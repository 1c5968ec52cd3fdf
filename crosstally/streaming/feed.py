"""Read the feed as a stream and run jobs over its micro-batches."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crosstally.questionnaire import FEED_SCHEMA
from crosstally.runtime.filesystem import is_file
from crosstally.runtime.session import is_local, session_defaults
from crosstally.runtime.workspace import create_scratch_folder, scratch_scope
from crosstally.sources.tables import table_path

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Read messages from a Parquet file or directory as a streaming DataFrame."""
    if is_file(spark, path):
        # The file stream source needs a directory or glob, so turn the file name into a glob.
        path = re.sub(r"([^/]+)\Z", r"{\1}", path)
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def start_job(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, label)`` on each micro-batch. Replays reuse the same label.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until it is stopped. Without
    one, it terminates after processing all available data.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The state store is updated only when a batch is evaluated. Force exactly one evaluation,
        # whether the job reads the batch several times or skips it as a replay.
        batch_df.persist()
        try:
            batch_df.write.format("noop").mode("append").save()
            with scratch_scope():
                process_batch(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    spark = stream_df.sparkSession
    conf = dict(_ROCKSDB_STATE_CONF)
    if is_local(spark):
        # Each shuffle partition opens a state store, and the default of 200 is meant for a cluster.
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with session_defaults(spark, conf):
        return writer.start()


def run_available_now(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    output_dir: str | None,
) -> str:
    """Run a job on all available feed data in ``data_dir`` and return its output directory."""
    output_dir = output_dir or create_scratch_folder(spark, "stream")
    query = start_query(
        read_feed(spark, table_path(data_dir, "response_feed")), output_dir
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return output_dir
