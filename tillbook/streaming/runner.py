"""Helpers for reading raw tables as streams and starting ``foreachBatch`` queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.schemas import RAW_TABLE_SCHEMAS
from tillbook.storage import temporary_scratch

# For state that grows with the row count: RocksDB keeps it on disk, and each batch uploads only a changelog.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_raw(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the raw input ``<data_dir>/<name>.parquet`` as a stream with its declared schema."""
    reader = spark.readStream.schema(RAW_TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming source rejects a path to a single file, but a glob matches a file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` per micro-batch, checkpointing to a shared directory.

    By default the query processes the available data and stops. With a trigger interval such as
    ``interval="5 minutes"`` it keeps running. After a restart, Spark replays the uncommitted batch
    with the same batch id, so ``process_batch`` must be idempotent.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_with_cleanup)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
