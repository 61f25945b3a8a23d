"""Shared helpers for streaming jobs: file sources, deduplication and query startup."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, min_by, struct
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from claimgraph.scratch import temporary_tables
from claimgraph.session import default_setting

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a streaming DataFrame."""
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit one row per key: the first by ``order_by`` in the first micro-batch containing the key.

    Requires the ``update`` output mode. State is never evicted. ``dropDuplicates`` would keep an
    arbitrary row and shuffle all duplicates of a key to one task; an aggregation avoids both. A key
    counts as new while all of its rows have the same batch timestamp.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            min_by(struct(*stream.columns), struct(*order_by)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("first.*")
    )


def start(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and an idempotency tag.

    The tag is stable across replays of a batch. State grows with the data, so the state store
    defaults to RocksDB unless the session configures a provider.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with temporary_tables():
            batch_handler(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .trigger(**trigger)
    )
    with default_setting(spark, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER):
        return writer.start(checkpointLocation=checkpoint)
