"""Shared streaming utilities: a Parquet file source and exactly-once micro-batch processing."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fairnight.sources.schemas import Schema, to_ddl
from fairnight.sources.workspace import Workspace

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files from a folder as a stream with an explicit schema."""
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


@contextmanager
def state_partitioned(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Set the number of state store partitions for queries first started inside this context.

    The count is fixed once a query has started. Every micro-batch commits every partition, so small streams run much
    faster with fewer partitions. ``None`` uses the session's shuffle partition count.
    """
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, partitions or original_partitions)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def create_checkpointed_writer(
    stream_df: DataFrame, workspace: Workspace, name: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to the workspace, alongside its target tables.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it processes all
    available data and terminates.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{workspace.root}/streams/{name}"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch tag.

    On restart, Spark replays the last batch with the same tag. Stored tables skip tags they have already merged,
    so the replay is idempotent. No watermark is set, so late rows are never dropped.
    """
    writer = create_checkpointed_writer(
        stream_df, workspace, name, interval
    ).outputMode("update")
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch_{batch_id}")
    ).start()
